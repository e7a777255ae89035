"""Apply a change data capture (CDC) log to a replica of a source table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarn.functions.rows import extract_struct_fields, all_not_null
from tarn.functions.time import wall_clock
from tarn.operators.joins import lookup_join
from tarn.spec import TableSpec


def filter_table_changes(
    change_log: DataFrame, spec: TableSpec, *change_types: str
) -> DataFrame:
    """Return the changes for one table, optionally restricted to the given change types."""
    changes = change_log.filter(F.col("source_table") == spec.name)
    return (
        changes.filter(F.col("change_type").isin(*change_types))
        if change_types
        else changes
    )


def get_latest_changes(change_log: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the latest change per key by `change_id`, as `change_type` and the table's columns.

    When streaming, the aggregation state also retains deletes, so a late-arriving change cannot undo one.
    """
    changes = filter_table_changes(change_log, spec).filter(all_not_null(spec.keys))
    latest = changes.groupBy(*spec.keys).agg(
        F.max(F.struct("change_id", "change_type", *spec.values)).alias("_last")
    )
    return latest.select(
        *spec.keys, *extract_struct_fields("_last", ["change_type", *spec.values])
    )


def get_upsert_rows(latest_changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the row to upsert for each changed key, excluding keys whose latest change is a delete."""
    return latest_changes.filter(F.col("change_type") != "delete").select(spec.columns)


def reconstruct_source_as_of(
    snapshot: DataFrame, change_log: DataFrame, spec: TableSpec, as_of: datetime
) -> DataFrame:
    """Reconstruct the source table just before `as_of` from an earlier snapshot and the subsequent changes."""
    latest_changes = get_latest_changes(
        change_log.filter(F.col("committed_at") < wall_clock(as_of)), spec
    )
    unchanged = lookup_join(
        snapshot, latest_changes.select(*spec.keys), spec.keys, "left_anti"
    )
    return unchanged.unionByName(get_upsert_rows(latest_changes, spec))
