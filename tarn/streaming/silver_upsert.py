"""Upsert streamed row versions into Silver, keeping exactly one current row per key.

For each key, existing and incoming rows are ordered by version, then column by column, and the greatest is kept.
This does not depend on arrival order, so a late or duplicate version never replaces a newer one.
"""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import suppress
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarn.errors import MissingTableError
from tarn.functions.frames import empty_dataframe
from tarn.functions.rows import extract_struct_fields
from tarn.operators.joins import key_range_filter, semi_join
from tarn.operators.versions import row_ordering_key, filter_valid_rows
from tarn.plans.rewrite import replace_rows
from tarn.sources.files import stream_parquet
from tarn.sources.history import validate_file_columns, read_history
from tarn.sources.schema import conform_to_schema
from tarn.spec import TableSpec
from tarn.storage.lake import Lake
from tarn.storage.scratch import Scratch
from tarn.storage.table import Snapshot, StoredTable
from tarn.streaming.progress import StreamCheckpoint


def start(
    lake: Lake, spec: TableSpec, versions_df: DataFrame, progress: StreamCheckpoint
) -> StreamingQuery:
    """Upsert a stream of row versions. A stream that is missing a declared column is rejected."""
    versions_df = conform_to_schema(versions_df, spec)
    _deduplicate_silver(lake, spec)
    return progress.for_each_batch(
        versions_df, lambda batch_df: upsert_latest(lake, spec, batch_df)
    )


def follow_folder(
    lake: Lake, spec: TableSpec, folder: str, progress: StreamCheckpoint
) -> StreamingQuery:
    """Upsert new rows from a history directory, which holds either plain Parquet files or a `StoredTable`.

    A file with a missing column fails the query before its batch is applied.
    """
    with suppress(MissingTableError):
        read_history(lake.spark, folder, spec, every_file=False)
    if StoredTable.is_at(lake.spark, folder):
        return _start_catch_up_stream(
            lake,
            spec,
            StoredTable.open(lake.spark, folder),
            f"followed {folder}",
            progress,
        )

    def validate_and_upsert(batch_df: DataFrame) -> None:
        validate_file_columns(batch_df, spec)
        upsert_latest(lake, spec, batch_df)

    versions_df = stream_parquet(lake.spark, folder, spec.schema, located=True)
    _deduplicate_silver(lake, spec)
    return progress.for_each_batch(versions_df, validate_and_upsert)


def start_upsert_from_bronze(
    lake: Lake, spec: TableSpec, progress: StreamCheckpoint
) -> StreamingQuery:
    """Upsert the rows added to the lake's Bronze table each time a new snapshot is published."""
    return _start_catch_up_stream(
        lake, spec, lake.bronze(spec), "followed_bronze", progress
    )


def _deduplicate_silver(lake: Lake, spec: TableSpec) -> None:
    """Deduplicate Silver by key up front, in case the stream never receives any rows."""
    if not lake.silver(spec).current().own_mark("one_row_per_key"):
        upsert_latest(lake, spec, empty_dataframe(lake.spark, spec.schema))


def _start_catch_up_stream(
    lake: Lake,
    spec: TableSpec,
    bronze: StoredTable,
    mark_key: str,
    progress: StreamCheckpoint,
) -> StreamingQuery:
    bronze.current()
    _deduplicate_silver(lake, spec)

    def catch_up(commits_df: DataFrame) -> None:
        snapshot = bronze.current()
        last_processed_version = lake.silver(spec).current().marks.get(mark_key)
        if snapshot.version != last_processed_version:
            increment = (
                snapshot.without(bronze.at(last_processed_version))
                if last_processed_version
                else snapshot
            )
            upsert_latest(
                lake,
                spec,
                conform_to_schema(increment.read(), spec),
                {mark_key: snapshot.version},
            )

    return progress.for_each_batch(bronze.publications(), catch_up)


def upsert_latest(
    lake: Lake,
    spec: TableSpec,
    versions_df: DataFrame,
    marks: Mapping[str, Any] | None = None,
) -> Snapshot:
    """Upsert one batch into Silver, rewriting only the partitions in which a row changes."""
    snapshot = lake.silver(spec).current()
    existing_df = filter_valid_rows(snapshot.read(), spec)
    incoming_df = filter_valid_rows(versions_df, spec)
    # Other loads may leave duplicate keys, so prune to the incoming keys only if Silver is known to be deduplicated.
    if snapshot.own_mark("one_row_per_key"):
        existing_df = semi_join(
            existing_df.filter(key_range_filter(incoming_df, spec.keys[0])),
            incoming_df,
            spec.keys,
        )
    candidates_df = existing_df.withColumn("_stored", F.lit(True)).unionByName(
        incoming_df.withColumn("_stored", F.lit(False))
    )
    # Break ties in favor of the existing row, so that a redelivered row is a no-op.
    latest_row = F.max(F.struct(row_ordering_key(spec).alias("row"), "_stored"))
    latest_df = candidates_df.groupBy(*spec.keys).agg(
        latest_row.alias("_best"), F.count_if("_stored").alias("_stored_rows")
    )
    changed_df = latest_df.filter("_stored_rows > 1 OR NOT _best._stored")
    with Scratch(lake.spark) as scratch:
        upserts_df = scratch.keep(
            changed_df.select(
                *spec.keys, *extract_struct_fields("_best.row", spec.values)
            )
        )
        marks = {**(marks or {}), "one_row_per_key": True}
        return replace_rows(
            snapshot, spec.keys, removed=upserts_df, added=upserts_df, marks=marks
        )
