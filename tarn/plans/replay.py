"""Loads that replay the change log to reconstruct the source at another point in time."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarn.errors import LakeError
from tarn.functions.frames import prepend_labels, union_by_name
from tarn.functions.time import wall_clock
from tarn.operators.change_log import filter_table_changes, reconstruct_source_as_of
from tarn.operators.merge import INSERT, UPDATE_AFTER
from tarn.plans import bronze, silver
from tarn.plans.runs import LoadRun, full_reload, incremental_run
from tarn.sources import Source
from tarn.sources.frames import FrameSource
from tarn.spec import TableSpec
from tarn.storage.lake import Lake
from tarn.tables import TABLES


def backfill(
    lake: Lake,
    spec: TableSpec,
    initial_source: Source,
    change_log: DataFrame,
    load_times: Sequence[datetime],
) -> DataFrame:
    """Backfill missed incremental Bronze loads, each against the source as of its load time.

    `initial_source` is the source at the start of the change log. Returns the appended rows with their
    `load_time`. Loads completed by an earlier call are included in the result but not rerun.
    """
    table = lake.bronze(spec)
    initial_df = initial_source.read(spec)
    appended_dfs = []
    completed = {
        snapshot.marks["backfill"]: snapshot
        for snapshot in table.current().setters("backfill")
    }
    for load_time in sorted(set(load_times)):
        published = completed.get(load_time.isoformat())
        if published is None:
            source = FrameSource(
                {
                    spec.name: reconstruct_source_as_of(
                        initial_df, change_log, spec, load_time
                    )
                }
            )
            published = bronze.load_incremental(
                lake, spec, source, marks={"backfill": load_time.isoformat()}
            )
        appended_dfs.append(
            published.added()
            .read()
            .select(wall_clock(load_time).alias("load_time"), *spec.columns)
        )
    return union_by_name(appended_dfs)


def simulate_incremental_inserts(
    lake: Lake,
    source: Source,
    change_log: DataFrame,
    specs: Sequence[TableSpec] = TABLES,
) -> dict[str, DataFrame]:
    """Simulate incremental loads on an empty lake: load the source, add the change log's inserts, and load again.

    Returns the rows added to each table by the second load, labelled with their `layer`.
    """
    if any(
        table.exists()
        for spec in specs
        for table in (lake.bronze(spec), lake.silver(spec))
    ):
        raise LakeError(
            f"a rehearsal would overwrite the tables under {lake.root}; give it an empty folder"
        )
    initial_dfs = {spec.name: source.read(spec) for spec in specs}
    updated_dfs = {
        spec.name: initial_dfs[spec.name].unionByName(
            _get_inserted_rows(change_log, spec)
        )
        for spec in specs
    }
    LoadRun(lake, FrameSource(initial_dfs), full_reload(specs)).execute(
        tables_at_once=len(specs)
    )
    LoadRun(lake, FrameSource(updated_dfs), incremental_run(specs), feed=True).execute(
        tables_at_once=len(specs)
    )
    return {spec.name: _get_added_rows(lake, spec) for spec in specs}


def _get_inserted_rows(change_log: DataFrame, spec: TableSpec) -> DataFrame:
    return (
        filter_table_changes(change_log, spec, "insert")
        .select("change_id", *spec.columns)
        .distinct()
        .drop("change_id")
    )


def _get_added_rows(lake: Lake, spec: TableSpec) -> DataFrame:
    appended_df = lake.bronze(spec).current().added().read()
    upserted_df = silver.read_change_feed(lake, spec).filter(
        F.col("change_type").isin(INSERT, UPDATE_AFTER)
    )
    return union_by_name(
        [
            prepend_labels(appended_df, layer="bronze"),
            prepend_labels(upserted_df.select(spec.columns), layer="silver"),
        ]
    )
