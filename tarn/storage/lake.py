"""The standard data lake layout: `<root>/<area>/<table>`."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import suppress
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, LongType, StringType, StructField, StructType

from tarn.errors import MissingTableError
from tarn.spec import TableSpec
from tarn.storage.paths import Location
from tarn.storage.table import Snapshot, StoredTable

LAYERS = ("bronze", "silver")


@dataclass(frozen=True)
class Lake:
    """Resolves the stored tables associated with each source table.

    `areas` overrides an area's default location under the root, e.g. `{"archive": "s3a://cold/archive"}`.
    """

    spark: SparkSession = field(repr=False)
    root: str
    areas: Mapping[str, str] = field(default_factory=dict)

    def path(self, area: str, name: str) -> str:
        """Return the directory path for `name` in the given area."""
        return f"{self.areas.get(area, f'{self.root}/{area}')}/{name}"

    def bronze(self, spec: TableSpec) -> StoredTable:
        """Return the Bronze table: every ingested row version, in a directory that any Parquet reader can open."""
        return replace(self._table("bronze", spec, spec.partition), plain=True)

    def silver(self, spec: TableSpec) -> StoredTable:
        """Return the Silver table: the current rows for each key."""
        return self._table("silver", spec, spec.partition)

    def layer(self, name: str, spec: TableSpec) -> StoredTable:
        """Return the Bronze or Silver table by layer name."""
        return {"bronze": self.bronze, "silver": self.silver}[name](spec)

    def archive(self, spec: TableSpec) -> StoredTable:
        """Return the table of superseded versions moved out of Bronze."""
        return self._table("archive", spec, spec.partition)

    def mirror(self, spec: TableSpec) -> StoredTable:
        """Return the replica of the source table that is maintained from its change log."""
        return self._table("mirror", spec, spec.partition)

    def conflicts(self, spec: TableSpec) -> StoredTable:
        """Return the table of candidate rows whose update was rejected by the latest merge."""
        return self._table("conflicts", spec, partition=None)

    def ties(self, spec: TableSpec) -> StoredTable:
        """Return the table of candidate rows for keys that had multiple candidates in the latest Silver load.

        These are the unresolved conflicts for the next merge.
        """
        return self._table("ties", spec, partition=None)

    def streamed(self, spec: TableSpec) -> StoredTable:
        """Return the table of keys and versions written to Bronze by the change stream instead of a batch load."""
        schema = StructType([spec.schema[name] for name in spec.identity])
        return StoredTable(
            self.spark,
            self.path("streamed", spec.name),
            schema,
            order=tuple(spec.identity),
        )

    def quarantine(self, spec: TableSpec) -> StoredTable:
        """Return the table of source rows that the latest validated load excluded from Bronze, with the reason."""
        return self._table("quarantine", spec, "outcome", outcome=StringType())

    def change_feed(self, spec: TableSpec) -> StoredTable:
        """Return the table of rows changed by merges, partitioned by the Silver version each merge produced."""
        return self._table(
            "changes",
            spec,
            "silver_version",
            change_type=StringType(),
            silver_version=LongType(),
        )

    def existing_tables(self, spec: TableSpec) -> list[StoredTable]:
        """Return the published tables associated with a source table."""
        getters = (
            self.bronze,
            self.silver,
            self.archive,
            self.mirror,
            self.conflicts,
            self.quarantine,
            self.change_feed,
        )
        return [
            get_table(spec)
            for get_table in (*getters, self.ties, self.streamed)
            if get_table(spec).exists()
        ]

    def all_tables(self) -> list[StoredTable]:
        """Return all published tables across all areas."""
        tables = []
        for area in sorted({*Location(self.spark, self.root).names(), *self.areas}):
            for name in Location(self.spark, self.path(area, "")).names():
                with suppress(MissingTableError):
                    tables.append(StoredTable.open(self.spark, self.path(area, name)))
        return tables

    def publish(
        self, name: str, df: DataFrame, partition: str | None = None
    ) -> Snapshot:
        """Overwrite a table derived from the layers, such as a dimension or a report."""
        return StoredTable(
            self.spark, self.path("derived", name), df.schema, partition
        ).replace(df)

    def _table(
        self,
        area: str,
        spec: TableSpec,
        partition: str | None,
        **extra_columns: DataType,
    ) -> StoredTable:
        schema = StructType(
            [
                *spec.schema,
                *[
                    StructField(name, data_type)
                    for name, data_type in extra_columns.items()
                ],
            ]
        )
        return StoredTable(
            self.spark,
            self.path(area, spec.name),
            schema,
            partition,
            tuple(spec.identity),
        )
