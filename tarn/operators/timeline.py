"""Skew-resistant window operations, partitioned by key and ordered by time.

A regular window sorts all rows of a key in one task. `Timeline` first detects hot keys and range-partitions
their history into time slices of roughly equal size. The window then runs within each slice, and a summary with
one row per slice carries state across slice boundaries. All other keys are assigned entirely to slice 0.
If there are no hot keys, the optimiser prunes the summary and only the regular window runs.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType

from tarn.functions.rows import (
    is_distinct_from,
    extract_struct_fields,
    all_not_null,
    alias_columns,
    coalesce_to_zero,
)
from tarn.session import shuffle_partitions

# A single task sorts this many rows quickly, so smaller groups are never split.
MIN_SLICE_ROWS = 10_000
# Rows are counted per hash bucket of the key, which bounds the data that skew detection shuffles and collects.
MIN_BUCKETS, MAX_BUCKETS = 1 << 10, 1 << 17
# With this many sampled timestamps per slice, slice sizes vary by about 10%.
SAMPLES_PER_SLICE = 100


class Timeline:
    """Partitions a table's history into time slices for skew-resistant window operations.

    `rows` is used only to compute the slicing. It must include every key and timestamp later passed to a
    method, and may be the raw table, before any filter or aggregation. The slicing never affects results.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        time_col: str,
        min_slice_rows: int = MIN_SLICE_ROWS,
    ) -> None:
        self._keys, self._time = list(keys), time_col
        self._moments = rows.select(*keys, time_col)
        self._hot, bounds = self._measure(min_slice_rows)
        bounds_array = _array_literal(bounds, rows.schema[time_col].dataType)
        # Slice n spans boundary n to boundary n + 1, inclusive. A row exactly on a boundary therefore fits several
        # slices, or many if its timestamp is frequent enough to be chosen as a boundary repeatedly.
        self._first_slice = self._if_hot(
            _bisect_array(
                bounds_array, len(bounds), lambda bound: bound < F.col(time_col)
            )
        )
        self._last_slice = self._if_hot(
            _bisect_array(
                bounds_array, len(bounds), lambda bound: bound <= F.col(time_col)
            )
        )
        self._within_slice = Window.partitionBy(*keys, "_slice").orderBy(time_col)
        self._across_slices = Window.partitionBy(*keys).orderBy("_slice")
        self._earlier_slices = self._across_slices.rowsBetween(
            Window.unboundedPreceding, -1
        )

    def with_previous(self, rows: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
        """Deduplicate by key and time, and add `_previous`: the time and `columns` of the preceding row, if any.

        Among rows with the same key and time, the greatest by `columns`, compared left to right, is kept.
        Keys and timestamps must not be null.
        """
        row_struct = F.struct(self._time, *columns)
        rows = rows.select(*self._keys, self._time, *columns)
        hot_df = self._sliced(rows.filter(self._hot))
        summary_df = self._summarise(
            hot_df, _carried=F.lag(F.max(row_struct)).over(self._across_slices)
        )

        # Slicing cannot split rows with the same timestamp, so pre-aggregate hot keys. Other keys skip this shuffle.
        group_cols = [*self._keys, self._time, "_slice"]
        deduped_hot_df = (
            hot_df.groupBy(group_cols)
            .agg(F.max(row_struct).alias("_row"))
            .select(*group_cols, *extract_struct_fields("_row", columns))
        )
        dedup_window = self._within_slice.orderBy(self._time, *map(F.desc, columns))
        previous = F.max(row_struct).over(
            dedup_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        versions_df = (
            self._sliced(rows.filter(~self._hot))
            .unionByName(deduped_hot_df)
            .withColumn("_previous", previous)
            .filter(is_distinct_from(F.col("_previous")[self._time], F.col(self._time)))
        )
        versions_df = self._attach(versions_df, summary_df)
        return versions_df.withColumn(
            "_previous", F.coalesce("_previous", "_carried")
        ).drop("_carried")

    def with_periods(self, versions_df: DataFrame) -> DataFrame:
        """Add `_number`, the 1-based row number within the key, and `_until`, the next row's timestamp or null.

        `versions_df` must be unique by key and time.
        """
        sliced_df = self._sliced(versions_df)
        summary_df = self._summarise(
            sliced_df.filter(self._hot),
            _earlier_rows=F.sum(F.count("*")).over(self._earlier_slices),
            _next_start=F.lead(F.min(self._time)).over(self._across_slices),
        )
        numbered_df = sliced_df.withColumns(
            {
                "_number": F.row_number().over(self._within_slice),
                "_until": F.lead(self._time).over(self._within_slice),
            }
        )
        return (
            self._attach(numbered_df, summary_df)
            .withColumn("_number", F.col("_number") + coalesce_to_zero("_earlier_rows"))
            .withColumn("_until", F.coalesce("_until", "_next_start"))
            .drop("_earlier_rows", "_next_start")
        )

    def as_of_join(
        self, rows: DataFrame, versions_df: DataFrame, value: Column, output_col: str
    ) -> DataFrame:
        """Add `output_col` to each row: the maximum `value` among its key's versions at or before its timestamp.

        If `value` is a struct whose first field is the timestamp, this is the version in effect at that time.
        Both inputs use the timeline's column names and may contain ties and nulls. They are unioned and
        sorted once, so a row never fans out to multiple versions.
        """
        valid_versions_df = versions_df.filter(
            all_not_null([*self._keys, self._time])
        ).select(
            *self._keys,
            self._time,
            value.alias(output_col),
            self._first_slice.alias("_slice"),
        )
        summary_df = self._summarise(
            valid_versions_df.filter(self._hot).unionByName(
                self._hot_slices(), allowMissingColumns=True
            ),
            _carried=F.max(F.max(output_col)).over(self._earlier_slices),
        )
        # On a boundary, a version goes to its first slice and a row to a later one, so they match via the summary.
        non_boundary_df = valid_versions_df.filter(F.col("_slice") == self._last_slice)
        salted_df = rows.withColumn("_task", F.spark_partition_id()).withColumn(
            "_slice", self._spread(F.col("_task"))
        )
        filled_df = (
            salted_df.unionByName(non_boundary_df, allowMissingColumns=True)
            .withColumn(output_col, F.max(output_col).over(self._within_slice))
            .filter(F.col("_task").isNotNull())
        )
        return self._attach(filled_df, summary_df).select(
            *rows.columns, F.greatest(output_col, "_carried").alias(output_col)
        )

    def _spread(self, salt: Column) -> Column:
        """Assign a slice, salting boundary rows over their slices except the first, and null times over negative ones."""
        num_choices = F.greatest(self._last_slice - self._first_slice, F.lit(1))
        return F.when(F.col(self._time).isNull(), -1 - salt).otherwise(
            self._last_slice - salt % num_choices
        )

    def _hot_slices(self) -> DataFrame:
        """Return each hot key with every `_slice` that its rows can be assigned to."""
        return (
            self._moments.filter(self._hot)
            .select(
                *self._keys,
                self._first_slice.alias("_first"),
                self._last_slice.alias("_last"),
            )
            .distinct()
            .select(
                *self._keys, F.explode(F.sequence("_first", "_last")).alias("_slice")
            )
        )

    def _measure(self, min_slice_rows: int) -> tuple[Column, list[str]]:
        """Detect skew and return a predicate that matches every hot key, along with the slice boundaries."""
        num_buckets = min(
            max(8 * shuffle_partitions(self._moments.sparkSession), MIN_BUCKETS),
            MAX_BUCKETS,
        )
        bucket = F.pmod(F.xxhash64(*self._keys), F.lit(num_buckets))
        bucket_sizes = dict(self._moments.groupBy(bucket).count().collect())
        rows_per_slice = max(
            min_slice_rows, 4 * sum(bucket_sizes.values()) / num_buckets
        )
        hot_bucket_sizes = {
            bucket_id: size
            for bucket_id, size in bucket_sizes.items()
            if size > rows_per_slice
        }
        if not hot_bucket_sizes:
            return F.lit(False), []
        is_hot = bucket.isin(list(hot_bucket_sizes))
        num_slices = math.ceil(sum(hot_bucket_sizes.values()) / rows_per_slice)
        quantiles = _array_literal(
            [i / num_slices for i in range(1, num_slices)], DoubleType()
        )
        # As in Spark's range partitioning, estimate the boundaries from a fixed number of sampled rows per slice.
        fraction = min(1.0, SAMPLES_PER_SLICE / rows_per_slice)
        sample_df = self._moments.filter(is_hot).sample(fraction=fraction, seed=0)
        bounds = F.percentile_approx(
            self._time, quantiles, max(1000, 4 * num_slices)
        ).cast("array<string>")
        return is_hot, sample_df.agg(bounds).first()[0] or []

    def _if_hot(self, slice_id: Column) -> Column:
        return F.when(self._hot, slice_id).otherwise(0)

    def _sliced(self, rows: DataFrame) -> DataFrame:
        """Add `_slice` if it is missing. Reusing an existing one avoids another shuffle in chained calls."""
        return (
            rows
            if "_slice" in rows.columns
            else rows.withColumn("_slice", self._first_slice)
        )

    def _summarise(self, hot_df: DataFrame, **aggregations: Column) -> DataFrame:
        """Aggregate to one row per hot key and slice."""
        return hot_df.groupBy(*self._keys, "_slice").agg(*alias_columns(aggregations))

    def _attach(self, sliced_df: DataFrame, summary_df: DataFrame) -> DataFrame:
        return sliced_df.join(summary_df, [*self._keys, "_slice"], "left")


def _array_literal(values: Sequence[object], element_type: DataType) -> Column:
    """Build a constant array from one JSON string, to avoid sending thousands of individual literals to Spark."""
    return F.from_json(F.lit(json.dumps(list(map(str, values)))), "array<string>").cast(
        ArrayType(element_type)
    )


def _bisect_array(
    sorted_array: Column, length: int, predicate: Callable[[Column], Column]
) -> Column:
    """Count the leading elements of a sorted array that satisfy `predicate`, using binary search."""
    steps = F.array([F.lit(1 << power) for power in range(length.bit_length(), -1, -1)])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda count, step: F.when(
            predicate(F.get(sorted_array, count + step - 1)), count + step
        ).otherwise(count),
    )
