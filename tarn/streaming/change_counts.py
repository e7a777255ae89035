"""Monitor the change stream's hourly volume and count writes with a missing or backdated modification date."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tarn.functions.time import start_of_hour, start_of_month
from tarn.plans.rewrite import replace_rows
from tarn.storage.lake import Lake
from tarn.storage.table import StoredTable
from tarn.streaming.deliveries import deduplicate_changes
from tarn.streaming.progress import StreamCheckpoint

GROUP_BY_COLUMNS = ("hour_start", "source_table", "change_type")
# A write is backdated if its modification date precedes its commit time by more than this.
BACKDATED_THRESHOLD = timedelta(hours=24)


def hourly_counts(log: DataFrame) -> DataFrame:
    """Count distinct changes by commit hour, table and change type. Accepts a streaming or batch DataFrame."""
    is_write = F.col("change_type") != "delete"
    modified_at = F.col("modifieddate")
    changes_df = log.select(
        "change_id",
        start_of_hour(F.col("committed_at")).alias("hour_start"),
        "source_table",
        "change_type",
        (is_write & modified_at.isNull()).alias("undated"),
        (
            is_write
            & (F.col("committed_at") - modified_at > F.lit(BACKDATED_THRESHOLD))
        ).alias("backdated"),
    )
    return (
        deduplicate_changes(changes_df)
        .groupBy(*GROUP_BY_COLUMNS)
        .agg(
            F.count("*").alias("change_count"),
            F.count_if("undated").alias("undated_count"),
            F.count_if("backdated").alias("backdated_count"),
        )
    )


def counts_table(lake: Lake) -> StoredTable:
    """Return the counts table, partitioned by month so that a micro-batch rewrites only the affected months."""
    schema = StructType.fromDDL(
        "hour_start timestamp_ntz, source_table string, change_type string, "
        "change_count bigint, undated_count bigint, backdated_count bigint, month date"
    )
    return StoredTable(
        lake.spark, lake.path("derived", "change_counts"), schema, "month"
    )


def start(lake: Lake, log: DataFrame, progress: StreamCheckpoint) -> StreamingQuery:
    """Upsert hourly counts into `counts_table`. Each micro-batch holds its groups' new totals, not increments."""
    table = counts_table(lake)
    if not table.exists():
        table.at(0).publish()

    def upsert_totals(totals_df: DataFrame) -> None:
        updates_df = totals_df.withColumn("month", start_of_month(F.col("hour_start")))
        replace_rows(
            table.current(), GROUP_BY_COLUMNS, removed=updates_df, added=updates_df
        )

    return progress.for_each_stored_batch(hourly_counts(log), upsert_totals)
