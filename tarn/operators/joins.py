"""Skew-tolerant joins for data in which one key accounts for a large share of the rows.

Adaptive query execution (AQE) splits a skewed join partition only if the skewed side is on the left and both
sides come directly from a shuffle. A side that was just aggregated by the join key does not: Spark reuses
its partitioning, and the hot key stays in one task.

These joins use a hash of the key columns as the join key and then compare the columns themselves. This forces a
shuffle of the aggregated right side, so skew handling applies. One hash also sorts much faster than several columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tarn.errors import SchemaError
from tarn.functions.rows import all_of, all_not_null

# Each value of these types takes eight bytes in a Spark row, so the broadcast limit amounts to 8 MB.
FIXED_WIDTH_TYPES = (
    BooleanType,
    DateType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)
MAX_BROADCAST_VALUES = 1_000_000


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Join a possibly skewed `df` to `lookup_df`, which must have at most one row per join key."""
    _require_same_types(df, lookup_df, on)
    key_aliases = {name: f"_fact_{name}" for name in on}
    key_pairs = [(F.col(name), F.col(alias)) for name, alias in key_aliases.items()]
    if nulls_match:
        keys_match = all_of(left.eqNullSafe(right) for left, right in key_pairs)
    else:
        lookup_df = lookup_df.filter(all_not_null(on))
        # The coalesce stops Spark from using these equalities as join keys alongside the hash.
        keys_match = F.coalesce(
            all_of(left == right for left, right in key_pairs), F.lit(False)
        )
    hashes_match = F.xxhash64(*key_aliases) == F.xxhash64(*key_aliases.values())
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), hashes_match & keys_match, how
    ).drop(*key_aliases.values())


def semi_join(
    df: DataFrame, other_df: DataFrame, on: Sequence[str], nulls_match: bool = False
) -> DataFrame:
    """Return the rows whose join key is in `other_df`, preserving duplicates. Either side may be skewed."""
    return lookup_join(
        df, other_df.select(*on).distinct(), on, "left_semi", nulls_match
    )


def anti_join(
    df: DataFrame, other_df: DataFrame, on: Sequence[str], nulls_match: bool = False
) -> DataFrame:
    """Return the rows whose join key is not in `other_df`, preserving duplicates. Either side may be skewed."""
    return lookup_join(
        df, other_df.select(*on).distinct(), on, "left_anti", nulls_match
    )


def key_range_filter(batch: DataFrame, key: str) -> Column:
    """Build a pushdown predicate for the batch's min/max range of an integer or string key; other types get no filter.

    Data files are sorted by key, so a batch with a narrow key range lets the scan skip most pages.
    """
    if not isinstance(batch.schema[key].dataType, (IntegralType, StringType)):
        return F.lit(True)
    return F.col(key).between(*batch.agg(F.min(key), F.max(key)).first())


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if the row count and schema guarantee that `df` is small; otherwise let Spark decide.

    Spark cannot estimate a filter's selectivity, and learns the actual size only after shuffling the large side too.
    """
    is_broadcast_enabled = not df.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    is_fixed_width = all(
        isinstance(field.dataType, FIXED_WIDTH_TYPES) for field in df.schema
    )
    is_small = is_fixed_width and row_count * len(df.columns) <= MAX_BROADCAST_VALUES
    return F.broadcast(df) if is_broadcast_enabled and is_small else df


def _require_same_types(df: DataFrame, lookup_df: DataFrame, on: Sequence[str]) -> None:
    """Raise if the join key types differ, since equal values would hash differently and silently fail to match."""
    left_types = dict(df.dtypes)
    right_types = dict(lookup_df.dtypes)
    for name in on:
        if left_types[name] != right_types[name]:
            raise SchemaError(
                f"cannot match {name} of type {left_types[name]} with {name} of type {right_types[name]}"
            )
