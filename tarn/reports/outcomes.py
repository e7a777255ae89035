"""Load metrics computed by comparing a published snapshot with the previous one."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarn.functions.frames import union_with_source_label
from tarn.plans.runs import incremental_run
from tarn.plans.silver import get_merge_counts
from tarn.spec import TableSpec
from tarn.storage.table import Snapshot


def run_summary(
    source: DataFrame, snapshots: Mapping[str, Snapshot], spec: TableSpec
) -> DataFrame:
    """Return one row of counts for a table's two incremental loads, from the `snapshots` that a run published.

    `updated_rows` counts the stored rows that matched a single candidate, whether or not a value changed.
    """
    bronze, silver = (snapshots[load.name] for load in incremental_run([spec]))
    dfs_by_metric = {
        "source_rows": source,
        "bronze_before": bronze.previous().read(),
        "appended_rows": bronze.added().read(),
        "bronze_after": bronze.read(),
        "silver_before": silver.previous().read(),
        "silver_after": silver.read(),
    }
    merge_counts = get_merge_counts(silver)
    combined = union_with_source_label("_figure", dfs_by_metric, keep=[])
    return combined.agg(
        *[F.count_if(F.col("_figure") == name).alias(name) for name in dfs_by_metric]
    ).select(
        "source_rows",
        "bronze_before",
        "appended_rows",
        "bronze_after",
        "silver_before",
        F.lit(merge_counts.inserted_rows).cast("bigint").alias("inserted_rows"),
        F.lit(merge_counts.matched_rows).cast("bigint").alias("updated_rows"),
        F.lit(merge_counts.conflict_keys).cast("bigint").alias("conflict_keys"),
        "silver_after",
    )


def compare_partitions(snapshot: Snapshot, spec: TableSpec) -> DataFrame:
    """Return each partition's row counts before and after `snapshot` was published, and its latest version afterwards."""
    combined = union_with_source_label(
        "_when",
        {"before": snapshot.previous().read(), "after": snapshot.read()},
        spec.columns,
    )
    is_after = F.col("_when") == "after"
    return combined.groupBy(spec.partition).agg(
        F.count_if(~is_after).alias("rows_before"),
        F.count_if(is_after).alias("rows_after"),
        F.max(F.when(is_after, F.col(spec.version))).alias("newest_after"),
    )


def partition_outcomes(snapshot: Snapshot, spec: TableSpec) -> DataFrame:
    """Report how publishing `snapshot` affected the files of each partition.

    The `outcome` is `created`, `removed`, `rewritten` or `untouched`.
    """
    changed_partitions = (
        snapshot.added().partitions()
        | snapshot.previous().without(snapshot).partitions()
    )
    outcome = (
        F.when(F.col("rows_before") == 0, "created")
        .when(F.col("rows_after") == 0, "removed")
        .when(
            snapshot.table.partition_label().isin(sorted(changed_partitions)),
            "rewritten",
        )
        .otherwise("untouched")
    )
    return (
        compare_partitions(snapshot, spec)
        .drop("newest_after")
        .withColumn("outcome", outcome)
    )
