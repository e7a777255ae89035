"""Route a single change data capture (CDC) stream into the Bronze tables.

Unlike a scheduled load, this also captures versions that are overwritten between two extracts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tarn.functions.frames import union_by_name
from tarn.functions.rows import all_not_null
from tarn.operators.change_log import filter_table_changes
from tarn.operators.joins import key_range_filter, semi_join, anti_join
from tarn.operators.versions import (
    find_missing_rows,
    find_missing_versions,
    filter_valid_rows,
)
from tarn.plans.bronze import union_with_archive
from tarn.plans.erasures import exclude_erased_links
from tarn.plans.rewrite import replace_rows
from tarn.session import run_concurrently
from tarn.sources.change_log import change_log_schema
from tarn.spec import TableSpec
from tarn.storage.lake import Lake
from tarn.storage.scratch import Scratch
from tarn.storage.table import StoredTable
from tarn.streaming.progress import StreamCheckpoint
from tarn.tables import TABLES

WRITER_NAME = "stream"


def start(
    lake: Lake,
    log: DataFrame,
    progress: StreamCheckpoint,
    specs: Sequence[TableSpec] = TABLES,
) -> StreamingQuery:
    """Append each distinct inserted or updated row once, unless a batch load already stored its key and version.

    Streamed rows that share a key and version but differ in other columns are all appended. Changes with
    a null key or version go to the `quarantine` table.
    """
    for spec in specs:
        lake.bronze(spec).current()

    def append_batch(batch_df: DataFrame) -> None:
        run_concurrently(
            lake.spark,
            lambda spec: _append_batch(lake, spec, batch_df),
            specs,
            at_once=len(specs),
        )
        _quarantine_invalid_changes(lake, specs, batch_df)

    return progress.for_each_stored_batch(log, append_batch)


def read_streamed_rows(lake: Lake, spec: TableSpec) -> DataFrame:
    """Return the rows appended by the stream, including those since moved by compaction or retention."""
    history_df = union_with_archive(lake, spec, lake.bronze(spec).current())
    return semi_join(
        history_df, lake.streamed(spec).current(missing_ok=True).read(), spec.identity
    )


def quarantine(lake: Lake, specs: Sequence[TableSpec] = TABLES) -> StoredTable:
    """Return the table of inserts and updates quarantined for having a null key or version."""
    return StoredTable(
        lake.spark,
        lake.path("quarantine", "change_log"),
        change_log_schema(specs),
        "source_table",
    )


def _get_inserts_and_updates(batch_df: DataFrame, spec: TableSpec) -> DataFrame:
    return filter_table_changes(batch_df, spec, "insert", "update")


def _append_batch(lake: Lake, spec: TableSpec, batch_df: DataFrame) -> None:
    """Append a micro-batch's new rows to one Bronze table.

    New versions are recorded as streamed before their rows are committed, so a replayed batch does not
    mistake them for versions written by a batch load.
    """
    bronze_snapshot = lake.bronze(spec).current()
    streamed_snapshot = lake.streamed(spec).current(missing_ok=True)
    incoming_df = exclude_erased_links(
        lake, spec, filter_valid_rows(_get_inserts_and_updates(batch_df, spec), spec)
    )
    in_key_range = key_range_filter(incoming_df, spec.keys[0])
    with Scratch(lake.spark) as scratch:
        # Filter the history to the batch's versions first, so that a small batch never shuffles the full history.
        existing_df = scratch.keep(
            semi_join(
                union_with_archive(lake, spec, bronze_snapshot).filter(in_key_range),
                incoming_df,
                spec.identity,
            )
        )
        new_versions_df = find_missing_versions(
            incoming_df.select(spec.identity).distinct(), existing_df, spec
        )
        batch_loaded_df = find_missing_versions(
            existing_df, streamed_snapshot.read().filter(in_key_range), spec
        )
        staged = bronze_snapshot.table.stage(
            find_missing_versions(
                find_missing_rows(incoming_df, existing_df), batch_loaded_df, spec
            ),
            WRITER_NAME,
        )
        if not staged.is_empty:
            new_versions_df = scratch.keep(new_versions_df)
            replace_rows(
                streamed_snapshot,
                spec.identity,
                removed=new_versions_df,
                added=new_versions_df,
            )
            bronze_snapshot.publish(add=staged)


def _quarantine_invalid_changes(
    lake: Lake, specs: Sequence[TableSpec], batch_df: DataFrame
) -> None:
    snapshot = quarantine(lake, specs).current(missing_ok=True)
    invalid_df = union_by_name(
        _get_inserts_and_updates(batch_df, spec).filter(~all_not_null(spec.identity))
        for spec in specs
    ).distinct()
    staged = snapshot.table.stage(
        anti_join(invalid_df, snapshot.read(), ["change_id"]), WRITER_NAME
    )
    if not staged.is_empty or snapshot.version == 0:
        snapshot.publish(add=staged)
