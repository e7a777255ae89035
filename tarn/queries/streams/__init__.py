"""Streaming loads, each run until it has processed all exported input."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tarn.queries.exports import Exports, common_columns, union_table_reports
from tarn.session import defaults, recommended_settings
from tarn.storage.lake import Lake
from tarn.streaming import bronze_append, change_counts, mirror, signups, silver_upsert
from tarn.streaming.progress import StreamCheckpoint
from tarn.tables import ADDRESS, CUSTOMER_ADDRESS, TABLES


def _run_stream_to_completion(
    lake: Lake, start_query: Callable[[StreamCheckpoint], StreamingQuery]
) -> None:
    """Run a stream to completion with the recommended settings, since its state layout is fixed when it starts."""
    with defaults(lake.spark, recommended_settings(lake.spark)):
        start_query(StreamCheckpoint(lake.path("streams", "trial"))).awaitTermination()


def stream_bronze_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the change stream to the three Bronze tables and return the appended rows."""
    data = Exports(spark, data_dir)
    lake = data.trial_lake(bronze=TABLES)
    _run_stream_to_completion(
        lake, partial(bronze_append.start, lake, data.change_stream())
    )
    return union_table_reports(
        lambda spec: bronze_append.read_streamed_rows(lake, spec).select(
            common_columns(spec)
        )
    )


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the streamed address history into Silver and return the table, one row per address."""
    data = Exports(spark, data_dir)
    lake = data.trial_lake(silver=[ADDRESS])
    _run_stream_to_completion(
        lake,
        partial(
            silver_upsert.follow_folder, lake, ADDRESS, data.path("bronze_address")
        ),
    )
    return lake.silver(ADDRESS).read()


def stream_source_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all logged inserts, updates and deletes to the mirror of the link table and return it."""
    data = Exports(spark, data_dir)
    lake = data.trial_lake()
    _run_stream_to_completion(
        lake,
        partial(
            mirror.start, lake, CUSTOMER_ADDRESS, data.source, data.change_stream()
        ),
    )
    return lake.mirror(CUSTOMER_ADDRESS).read()


def stream_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the change stream by hour and return the stored counts."""
    data = Exports(spark, data_dir)
    lake = data.trial_lake()
    _run_stream_to_completion(
        lake, partial(change_counts.start, lake, data.change_stream())
    )
    return change_counts.counts_table(lake).read().drop("month")


def stream_complete_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build complete sign-ups from the change stream and read them back from the output directory."""
    data = Exports(spark, data_dir)
    lake = data.trial_lake()
    output_path = lake.path("derived", "signups")
    _run_stream_to_completion(
        lake, partial(signups.start, data.change_stream(), output_path)
    )
    return spark.read.parquet(output_path)
