"""Readers for the source database's change data capture (CDC) log of inserts, updates and deletes.

All tables share one log. Each change record holds the full after-image of the row, or only the key for a
delete; columns that belong to other tables are null. `change_id` increases in commit order. Changes may
be delivered late and more than once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tarn.errors import SchemaError
from tarn.sources.files import read_parquet, stream_parquet
from tarn.spec import TableSpec
from tarn.tables import TABLES

HEADER_FIELDS = {
    "change_id": LongType(),
    "committed_at": TimestampNTZType(),
    "source_table": StringType(),
    "change_type": StringType(),
}


def change_log_schema(specs: Sequence[TableSpec] = TABLES) -> StructType:
    """Build the change log schema: the header fields followed by the union of the tables' columns."""
    column_types = dict(HEADER_FIELDS)
    for spec in specs:
        for column in spec.schema:
            if (
                column.name in HEADER_FIELDS
                or column_types.setdefault(column.name, column.dataType)
                != column.dataType
            ):
                raise SchemaError(
                    f"{spec.name}.{column.name} clashes with another column of the change log"
                )
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def read_change_log(
    spark: SparkSession, path: str, specs: Sequence[TableSpec] = TABLES
) -> DataFrame:
    """Read the changes delivered to a Parquet directory so far as a batch DataFrame."""
    return read_parquet(spark, path, change_log_schema(specs))


def stream_change_log(
    spark: SparkSession,
    path: str,
    specs: Sequence[TableSpec] = TABLES,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Read the change log as a stream, including changes that are delivered later."""
    return stream_parquet(spark, path, change_log_schema(specs), batch_bytes)
