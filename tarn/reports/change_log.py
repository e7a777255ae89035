"""Reports that use the source change log to find what scheduled loads based on modification dates would miss.

Changes with a null key column cannot be matched to a row and are excluded. Duplicate deliveries count once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarn.functions.rows import all_not_null
from tarn.functions.time import to_epoch_seconds
from tarn.operators.change_log import filter_table_changes
from tarn.operators.joins import lookup_join
from tarn.operators.timeline import Timeline
from tarn.spec import TableSpec

DEFAULT_LOAD_INTERVAL_HOURS = (1, 24, 168)


def suspect_changes(
    extract: DataFrame, change_log: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return the changes that are inconsistent with their key's previous state, using `extract` as the initial state.

    `finding` is the first rule that matches. `key_exists` is an insert of an existing key, and `key_missing` is any
    other change to a nonexistent key; both mean that a change is missing from the log. `undated`, `same_version` and
    `older_version` are writes that do not advance the version, and so are not merged into Silver.
    """
    changes = _get_changes_with_keys(change_log, spec).select(
        "change_id", "change_type", *spec.identity
    )
    with_previous = Timeline(changes, spec.keys, "change_id").with_previous(
        changes, ["change_type", spec.version]
    )
    initial_state = extract.groupBy(*spec.keys).agg(
        F.count("*").alias("_rows"), F.max(spec.version).alias("_newest")
    )

    is_first = F.col("_previous").isNull()
    change_type = F.col("change_type")
    version = F.col(spec.version)
    key_existed = F.when(is_first, F.col("_rows").isNotNull()).otherwise(
        F.col("_previous.change_type") != "delete"
    )
    previous_version = F.when(is_first, F.col("_newest")).otherwise(
        F.col(f"_previous.{spec.version}")
    )
    finding = (
        F.when((change_type == "insert") & key_existed, "key_exists")
        .when((change_type != "insert") & ~key_existed, "key_missing")
        .when(change_type == "delete", None)
        .when(version.isNull(), "undated")
        .when(version == previous_version, "same_version")
        .when(version < previous_version, "older_version")
    )
    classified = lookup_join(with_previous, initial_state, spec.keys, "left").select(
        *changes.columns,
        previous_version.alias("previous_version"),
        finding.alias("finding"),
    )
    return classified.filter(F.col("finding").isNotNull())


def schedule_coverage(
    history: DataFrame,
    change_log: DataFrame,
    spec: TableSpec,
    every_hours: Sequence[int] = DEFAULT_LOAD_INTERVAL_HOURS,
) -> DataFrame:
    """Count the logged writes that a scheduled load would never store, for each load interval.

    `missed_count` counts writes that are overwritten or deleted before the next load. `same_version_count` counts
    writes that the load reads but skips, because their key and version already exist in `history` or an earlier load.
    Loads are assumed to run at whole multiples of the interval since the Unix epoch.
    """
    is_write = F.col("change_type") != "delete"
    version = F.col(spec.version)
    changes = (
        _get_changes_with_keys(change_log, spec)
        .select("change_id", "committed_at", "change_type", *spec.identity)
        .distinct()
    )
    period = F.floor(
        to_epoch_seconds(F.col("committed_at")) / (3600 * F.col("every_hours"))
    )
    versions_seen = (
        changes.withColumn("every_hours", F.explode(F.lit(sorted(set(every_hours)))))
        .groupBy("every_hours", period.alias("_period"), *spec.keys)
        .agg(
            F.count_if(is_write).alias("_writes"),
            F.max_by(is_write, "change_id").alias("_ends_in_write"),
            F.max_by(F.when(is_write, version), "change_id").alias(spec.version),
        )
        .groupBy("every_hours", *spec.identity)
        .agg(
            F.sum("_writes").alias("_writes"),
            F.count_if("_ends_in_write").alias("_seen"),
        )
    )
    stored_versions = (
        history.select(spec.identity).distinct().withColumn("_stored", F.lit(True))
    )
    skipped_count = (
        F.when(version.isNull(), 0)
        .when(F.col("_stored"), F.col("_seen"))
        .otherwise(F.col("_seen") - 1)
    )
    by_interval = lookup_join(
        versions_seen, stored_versions, spec.identity, "left"
    ).groupBy("every_hours")
    return by_interval.agg(
        F.sum("_writes").alias("write_count"),
        (F.sum("_writes") - F.sum("_seen")).alias("missed_count"),
        F.sum(skipped_count).alias("same_version_count"),
    )


def _get_changes_with_keys(change_log: DataFrame, spec: TableSpec) -> DataFrame:
    return filter_table_changes(change_log, spec).filter(all_not_null(spec.keys))
