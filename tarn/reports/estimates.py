"""Approximate statistics from fixed-size sketches, for histories too large to count exactly every day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarn.functions.rows import all_not_null
from tarn.functions.time import seconds_between
from tarn.operators.timeline import Timeline
from tarn.operators.versions import filter_valid_rows
from tarn.spec import TableSpec

# 2^14 HyperLogLog buckets give a standard error of 0.8%.
SKETCH_BUCKET_BITS = 14
# The rank error of a percentile is at most count / accuracy. Each task's summary grows in proportion to this value.
PERCENTILE_ACCURACY = 2_000


def history_cardinality(history: DataFrame, spec: TableSpec) -> DataFrame:
    """Return each partition's exact row count and approximate distinct keys and versions. Only sketches are shuffled."""

    def estimate_distinct(columns: Sequence[str]) -> Column:
        hashed = F.when(all_not_null(columns), F.xxhash64(*columns))
        return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, SKETCH_BUCKET_BITS))

    return history.groupBy(F.col(spec.partition).alias("partition_value")).agg(
        F.count("*").alias("row_count"),
        estimate_distinct(spec.keys).alias("approx_keys"),
        estimate_distinct(spec.identity).alias("approx_versions"),
    )


def version_lifetimes(
    history: DataFrame, spec: TableSpec, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the time in seconds between consecutive versions of a key."""
    valid_rows = filter_valid_rows(history, spec)
    with_previous = Timeline(valid_rows, spec.keys, spec.version).with_previous(
        valid_rows
    )
    gap = seconds_between(F.col(f"_previous.{spec.version}"), F.col(spec.version))
    summary = with_previous.agg(
        F.count(gap).alias("gap_count"),
        F.percentile_approx(
            gap, [pct / 100 for pct in percentiles], PERCENTILE_ACCURACY
        ).alias("_gaps"),
    )
    by_percentile = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "_gaps"))
    exploded = summary.select(
        "gap_count", by_percentile.alias("percentile_pct", "gap_seconds")
    )
    return exploded.select("percentile_pct", "gap_count", "gap_seconds")


def hot_keys(df: DataFrame, columns: Sequence[str], share: float = 0.01) -> DataFrame:
    """Return the values in each ID column that account for at least `share` of all rows.

    The columns must have the same type. A frequent-items sketch yields at most 2 / `share` candidates per column,
    with no false negatives. A second scan counts only those, so the many rare values are never shuffled.
    """
    candidates = df.freqItems(list(columns), share / 2).first()
    candidate_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.when(F.col(name).isin(values), F.col(name)).alias("id_value"),
        )
        for name, values in zip(columns, candidates)
    ]
    counts = (
        df.select(F.inline(F.array(candidate_structs)))
        .groupBy("column_name", "id_value")
        .count()
    )
    counts = counts.withColumn(
        "_total", F.sum("count").over(Window.partitionBy("column_name"))
    )
    hot_values = counts.filter(
        F.col("id_value").isNotNull() & (F.col("count") / F.col("_total") >= share)
    )
    return hot_values.select(
        "column_name", "id_value", F.col("count").alias("approx_rows")
    )
