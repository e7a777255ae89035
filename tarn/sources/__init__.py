"""Readers that return a source table, or its change log, in the declared schema."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarn.operators.versions import take_first_rows
from tarn.spec import TableSpec


class Source(ABC):
    """Base class for the table sources that loads read from: `FileSource`, `DatabaseSource` and `FrameSource`."""

    @abstractmethod
    def read(self, spec: TableSpec, keep_added: bool = False) -> DataFrame:
        """Read all rows with the declared columns in order. If `keep_added` is set, append undeclared columns."""

    @abstractmethod
    def read_undescribed(self, name: str) -> DataFrame:
        """Read all rows of a table that has no `TableSpec`, using the schema reported by the source."""

    def read_first(self, spec: TableSpec, count: int) -> DataFrame:
        """Read the first `count` rows in ascending key order."""
        return take_first_rows(self.read(spec), spec, count)

    def read_newer(
        self, spec: TableSpec, watermark: str | None, keep_added: bool = False
    ) -> DataFrame:
        """Read rows with a version after the watermark string, or with any non-null version if it is None."""
        df = self.read(spec, keep_added)
        version = F.col(spec.version)
        if watermark is None:
            return df.filter(version.isNotNull())
        return df.filter(
            version > F.lit(watermark).cast(spec.schema[spec.version].dataType)
        )

    def check(self, spec: TableSpec) -> None:
        """Raise `SchemaError` unless the table has the declared columns. Does not read any rows."""
        self.read(spec)
