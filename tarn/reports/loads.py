"""Load dry runs and checks for differences that loads do not detect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarn.functions.frames import union_with_source_label
from tarn.functions.rows import all_not_null
from tarn.functions.time import seconds_between
from tarn.operators.joins import lookup_join
from tarn.operators.merge import find_ambiguous_keys
from tarn.operators.versions import (
    find_missing_rows,
    find_missing_versions,
    get_latest_versions,
    filter_valid_rows,
)
from tarn.spec import TableSpec


def pending_versions(
    source: DataFrame, bronze: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return the rows that an incremental Bronze load would append, with `stored_newest` and `reason`.

    `unmatchable` rows have a null key or version and are appended on every run. `late` rows are older than
    their key's latest stored version and will not reach Silver. The others are `new_key` or `newer`.
    """
    missing = find_missing_versions(source, bronze, spec)
    reason = (
        F.when(~all_not_null(spec.identity), "unmatchable")
        .when(F.col("stored_newest").isNull(), "new_key")
        .when(F.col(spec.version) > F.col("stored_newest"), "newer")
        .otherwise("late")
    )
    joined = lookup_join(
        missing, get_latest_versions(bronze, spec, "stored_newest"), spec.keys, "left"
    )
    return joined.withColumn("reason", reason)


def silent_edits(source: DataFrame, bronze: DataFrame, spec: TableSpec) -> DataFrame:
    """Return distinct source rows that changed without a new version, which the incremental load does not detect.

    `stored_rows` counts the Bronze rows with the same key and version.
    """
    bronze = filter_valid_rows(bronze, spec)
    stored_counts = bronze.groupBy(spec.identity).agg(F.count("*").alias("stored_rows"))
    return lookup_join(
        find_missing_rows(filter_valid_rows(source, spec), bronze),
        stored_counts,
        spec.identity,
    )


def merge_conflicts(bronze: DataFrame, silver: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the existing keys whose update a merge would reject, with their candidate and stored row counts."""
    return (
        lookup_join(bronze, find_ambiguous_keys(silver, bronze, spec), spec.identity)
        .groupBy(spec.identity)
        .agg(
            F.count("*").alias("candidate_rows"),
            F.count_distinct(F.struct(*spec.values)).alias("distinct_rows"),
            F.max("stored_rows").alias("stored_rows"),
        )
    )


def reconcile(source: DataFrame, silver: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the keys whose sets of distinct rows differ between the source and Silver."""
    sides = {"source": source.filter(all_not_null(spec.keys)), "silver": silver}
    row_counts = (
        union_with_source_label("_side", sides, spec.columns)
        .groupBy(spec.columns)
        .agg(*[F.count_if(F.col("_side") == side).alias(f"_{side}") for side in sides])
    )
    key_summary = row_counts.groupBy(*spec.keys).agg(
        F.when(F.sum("_silver") == 0, "only_source")
        .when(F.sum("_source") == 0, "only_silver")
        .when(F.min(F.least("_source", "_silver")) == 0, "different")
        .alias("finding"),
        *[F.sum(f"_{side}").alias(f"{side}_rows") for side in sides],
        *[
            F.max(F.when(F.col(f"_{side}") > 0, F.col(spec.version))).alias(
                f"{side}_modified"
            )
            for side in sides
        ],
    )
    return key_summary.filter(F.col("finding").isNotNull())


def freshness(bronze: DataFrame, silver: DataFrame, spec: TableSpec) -> DataFrame:
    """Count the keys for which Silver is behind, in sync with or ahead of Bronze, or that exist in only one layer.

    A default merge reverts keys that are `ahead` to an older version.
    """
    sides = {"_bronze": bronze, "_silver": silver}
    latest_versions = (
        union_with_source_label("_side", sides, spec.identity)
        .filter(all_not_null(spec.identity))
        .groupBy(*spec.keys)
        .agg(
            *[
                F.max(F.when(F.col("_side") == side, F.col(spec.version))).alias(side)
                for side in sides
            ]
        )
    )
    bronze_version, silver_version = map(F.col, sides)
    finding = (
        F.when(silver_version.isNull(), "only_bronze")
        .when(bronze_version.isNull(), "only_silver")
        .when(silver_version < bronze_version, "behind")
        .when(silver_version > bronze_version, "ahead")
        .otherwise("level")
    )
    return latest_versions.groupBy(finding.alias("finding")).agg(
        F.count("*").alias("key_count"),
        F.max(F.abs(seconds_between(silver_version, bronze_version))).alias(
            "max_gap_seconds"
        ),
    )
