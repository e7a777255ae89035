"""Import source tables into Bronze without a table spec. The tables need neither a key nor a date column."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField

from tarn.errors import LakeError
from tarn.functions.frames import prepend_labels, union_by_name
from tarn.functions.rows import coalesce_to_zero, quoted_col
from tarn.session import run_concurrently
from tarn.sources import Source
from tarn.storage.lake import Lake
from tarn.storage.table import Snapshot, StoredTable

log = logging.getLogger(__name__)


class ImportResult(NamedTuple):
    """Snapshots of the imported tables and errors for the failed ones, keyed by table name."""

    stored: dict[str, Snapshot]
    failed: dict[str, Exception]


def import_tables(
    lake: Lake, source: Source, table_names: Sequence[str], tables_at_once: int = 1
) -> ImportResult:
    """Overwrite each table's Bronze folder with all its source rows, using the schema reported by the source.

    A table that fails to import keeps its existing data and does not stop the other imports.
    """

    def try_import(name: str) -> Snapshot | Exception:
        try:
            df = source.read_undescribed(name)
            return StoredTable(
                lake.spark, lake.path("bronze", name), df.schema, plain=True
            ).replace(df)
        except (
            LakeError,
            PySparkException,
            Py4JJavaError,
            LookupError,
            OSError,
        ) as error:
            log.error("%s was not imported: %s", name, error)
            return error

    results = dict(
        zip(
            table_names,
            run_concurrently(lake.spark, try_import, table_names, tables_at_once),
        )
    )
    failed = {
        name: result
        for name, result in results.items()
        if isinstance(result, Exception)
    }
    return ImportResult(
        {name: result for name, result in results.items() if name not in failed}, failed
    )


def profile_columns(tables: Mapping[str, Snapshot]) -> DataFrame:
    """Return the position, row count, null count and total string or array length of each column of each table."""

    def build_column_stats(position: int, field: StructField) -> Column:
        column = quoted_col(field.name)
        length_fn = {StringType: F.length, ArrayType: F.array_size}.get(
            type(field.dataType)
        )
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(position).alias("column_position"),
            F.count("*").alias("row_count"),
            F.count_if(column.isNull()).alias("null_count"),
            (
                coalesce_to_zero(F.sum(length_fn(column)))
                if length_fn
                else F.lit(None).cast("bigint")
            ).alias("total_length"),
        )

    def profile_table(snapshot: Snapshot) -> DataFrame:
        column_stats = F.array(
            [
                build_column_stats(position, field)
                for position, field in enumerate(snapshot.schema, 1)
            ]
        )
        return (
            snapshot.read()
            .agg(column_stats.alias("columns"))
            .select(F.inline("columns"))
        )

    return union_by_name(
        prepend_labels(profile_table(snapshot), source_table=name)
        for name, snapshot in tables.items()
    )
