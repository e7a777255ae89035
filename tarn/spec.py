"""The source table specification that drives every load."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegralType,
    StringType,
    StructType,
)

from tarn.errors import SchemaError

# Types whose values map to unambiguous partition directory names in any time zone.
PARTITION_TYPES = (IntegralType, StringType, DateType, BooleanType)


@dataclass(frozen=True)
class TableSpec:
    """The schema, key columns, version column and lake partition column of a source table.

    `keys` identify an entity, and `version` orders that entity's rows. `partition` need not be part of
    the key, so two versions of an entity may be in different partitions. Names that start with an
    underscore are reserved for the library's internal columns.
    """

    name: str
    schema: StructType
    keys: tuple[str, ...]
    version: str
    partition: str

    def __post_init__(self) -> None:
        object.__setattr__(self, "keys", tuple(self.keys))
        for name in (self.name, *self.columns):
            if not name.isidentifier() or name.startswith("_"):
                raise SchemaError(
                    f"{name!r} must be a letter followed by letters, digits or underscores"
                )
        if len({name.lower() for name in self.columns}) < len(self.columns):
            raise SchemaError(f"{self.name} declares a column twice")
        unknown_columns = [
            name
            for name in (*self.identity, self.partition)
            if name not in self.columns
        ]
        if unknown_columns:
            raise SchemaError(f"{self.name} has no column {', '.join(unknown_columns)}")
        if not self.keys or len(set(self.identity)) < len(self.identity):
            raise SchemaError(
                f"{self.name} needs distinct key columns and a version column outside the key"
            )
        if not isinstance(self.schema[self.partition].dataType, PARTITION_TYPES):
            raise SchemaError(
                f"{self.name} must be partitioned by an integer, text, date or boolean column"
            )

    @classmethod
    def from_json(cls, json_text: str) -> TableSpec:
        """Parse a JSON object with this class's five fields, where `schema` is a Spark DDL string.

        Requires an active Spark session to parse the DDL.
        """
        fields = json.loads(json_text)
        expected_fields = set(cls.__dataclass_fields__)
        if set(fields) != expected_fields:
            raise SchemaError(
                f"a table description has exactly the fields {', '.join(sorted(expected_fields))}"
            )
        return cls(**{**fields, "schema": StructType.fromDDL(fields["schema"])})

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def identity(self) -> list[str]:
        """The key and version columns, which together identify one version of an entity."""
        return [*self.keys, self.version]

    @property
    def values(self) -> list[str]:
        """The columns outside the key."""
        return [name for name in self.columns if name not in self.keys]

    @property
    def attributes(self) -> list[str]:
        """The columns outside the key and the version."""
        return [name for name in self.values if name != self.version]
