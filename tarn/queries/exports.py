"""Read a folder of exported tables, and combine results from multiple tables under a common schema."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.functions.frames import prepend_labels, union_by_name
from tarn.session import run_concurrently
from tarn.sources.change_log import read_change_log, stream_change_log
from tarn.sources.files import FileSource, read_parquet
from tarn.spec import TableSpec
from tarn.storage.lake import Lake
from tarn.storage.scratch import get_checkpoint_dir
from tarn.tables import CUSTOMER_ADDRESS, TABLES


@dataclass(frozen=True)
class Exports:
    """Parquet exports: `src_<table>`, `bronze_<table>` and `silver_<table>` for each table, plus `source_changes`."""

    spark: SparkSession
    folder: str

    @property
    def source(self) -> FileSource:
        return FileSource(self.spark, self.path("src_{table}"))

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, layer: str, spec: TableSpec) -> DataFrame:
        """Read a table from the `src`, `bronze` or `silver` layer using its declared schema."""
        return read_parquet(self.spark, self.path(f"{layer}_{spec.name}"), spec.schema)

    def read_all(self, layer: str) -> list[DataFrame]:
        """Read a layer's customer, customer-address and address tables."""
        return [self.read(layer, spec) for spec in TABLES]

    def change_log(self) -> DataFrame:
        return read_change_log(self.spark, self.path("source_changes"))

    def change_stream(self) -> DataFrame:
        return stream_change_log(self.spark, self.path("source_changes"))

    def trial_lake(
        self, bronze: Sequence[TableSpec] = (), silver: Sequence[TableSpec] = ()
    ) -> Lake:
        """Create a new lake and seed the given tables from their exports."""
        lake = Lake(self.spark, str(get_checkpoint_dir(self.spark).new_folder("lake")))
        seeds = [(lake.bronze(spec), self.read("bronze", spec)) for spec in bronze]
        seeds += [(lake.silver(spec), self.read("silver", spec)) for spec in silver]
        run_concurrently(
            self.spark, lambda seed: seed[0].replace(seed[1]), seeds, at_once=len(seeds)
        )
        return lake


def union_table_reports(build_report: Callable[[TableSpec], DataFrame]) -> DataFrame:
    """Build a report for each of the three tables and union the results, with `source_table` as the first column."""
    return union_by_name(
        prepend_labels(build_report(spec), source_table=spec.name) for spec in TABLES
    )


def id_columns(spec: TableSpec) -> list[Column]:
    """Return the `customerid` and `addressid` columns, using null for any that is not part of the table's key."""
    return [
        F.col(name) if name in spec.keys else F.lit(None).cast("bigint").alias(name)
        for name in CUSTOMER_ADDRESS.keys
    ]


def with_id_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Replace the table's key columns with `id_columns`, placed first."""
    return df.select(*id_columns(spec), *df.drop(*spec.keys).columns)


def common_columns(spec: TableSpec) -> list[Column]:
    """Return the columns that project any of the three tables onto a common schema."""
    return [
        *id_columns(spec),
        F.col(spec.partition).alias("partition_value"),
        F.col("rowguid"),
        F.col(spec.version),
    ]
