"""Select rows from a table by key and version.

A row is valid if its key columns and version are all non-null. Each operator first reduces the history with an
aggregation or a per-key limit, which Spark applies before the shuffle, so no task ever holds all rows of a key.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarn.functions.rows import all_not_null
from tarn.functions.time import wall_clock
from tarn.operators.joins import lookup_join, anti_join
from tarn.spec import TableSpec


def filter_valid_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Drop rows with a null key column or version, and select the declared columns."""
    return df.filter(all_not_null(spec.identity)).select(spec.columns)


def take_first_rows(df: DataFrame, spec: TableSpec, num_rows: int) -> DataFrame:
    """Return the first `num_rows` rows, sorted by key and then the other columns (nulls last) for determinism."""
    return df.orderBy(
        [F.asc_nulls_last(name) for name in (*spec.keys, *spec.values)]
    ).limit(num_rows)


def find_missing_versions(
    source_df: DataFrame,
    history_df: DataFrame,
    spec: TableSpec,
    nulls_match: bool = False,
) -> DataFrame:
    """Return the source rows whose key and version are not in the history, regardless of age.

    Source rows are not deduplicated. Unless `nulls_match` is set, a row with a null key column or version
    matches nothing and is always returned.
    """
    return anti_join(source_df, history_df, spec.identity, nulls_match)


def find_missing_rows(source_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return the distinct source rows that are not in the history, comparing all source columns null-safely."""
    combined_df = source_df.withColumn("_stored", F.lit(False)).unionByName(
        history_df.withColumn("_stored", F.lit(True)), allowMissingColumns=True
    )
    return (
        combined_df.groupBy(source_df.columns)
        .agg(F.max("_stored").alias("_stored"))
        .filter("NOT _stored")
        .drop("_stored")
    )


def get_latest_versions(
    history_df: DataFrame,
    spec: TableSpec,
    output_col: str,
    runner_up: str | None = None,
) -> DataFrame:
    """Return each key with its latest version in `output_col`.

    `runner_up` names an extra column for the version of the key's second-latest row: equal on a tie, null if none.
    """
    valid_df = filter_valid_rows(history_df, spec)
    if runner_up is None:
        return valid_df.groupBy(*spec.keys).agg(F.max(spec.version).alias(output_col))
    version_window = Window.partitionBy(*spec.keys).orderBy(F.desc(spec.version))
    # Spark also applies this limit before the shuffle, so each task shuffles at most two rows per key.
    top_two_df = valid_df.withColumn(
        "_rank", F.row_number().over(version_window)
    ).filter("_rank <= 2")
    latest_df = top_two_df.withColumn(
        runner_up, F.lead(spec.version).over(version_window)
    ).filter("_rank = 1")
    return latest_df.select(
        *spec.keys, F.col(spec.version).alias(output_col), runner_up
    )


def find_duplicate_keys(history_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the keys with multiple valid rows, with their latest version (`_newest`) and whether it is `_tied`."""
    duplicate_keys_df = get_latest_versions(
        history_df, spec, "_newest", runner_up="_second"
    ).filter(F.col("_second").isNotNull())
    return duplicate_keys_df.select(
        *spec.keys, "_newest", (F.col("_second") == F.col("_newest")).alias("_tied")
    )


def get_latest_rows(
    history_df: DataFrame, spec: TableSpec, duplicate_keys_df: DataFrame | None = None
) -> DataFrame:
    """Return all valid rows at each key's latest version, including ties and duplicates.

    Pass a materialised `find_duplicate_keys` result as `duplicate_keys_df` to avoid aggregating the history again.
    """
    valid_df = filter_valid_rows(history_df, spec)
    if duplicate_keys_df is None:
        return lookup_join(
            valid_df,
            get_latest_versions(history_df, spec, spec.version),
            spec.identity,
            "left_semi",
        )
    is_latest = F.col("_newest").isNull() | (F.col("_newest") == F.col(spec.version))
    return (
        lookup_join(valid_df, duplicate_keys_df, spec.keys, "left")
        .filter(is_latest)
        .select(spec.columns)
    )


def row_ordering_key(spec: TableSpec) -> Column:
    """Build a struct that orders a key's rows by version, then by attributes from left to right, nulls first."""
    return F.struct(spec.version, *spec.attributes)


def deduplicate_by_key(history_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one valid row per key: the one with the greatest `row_ordering_key`."""
    latest_df = (
        filter_valid_rows(history_df, spec)
        .groupBy(*spec.keys)
        .agg(F.max(row_ordering_key(spec)).alias("_row"))
    )
    return latest_df.select(*spec.keys, "_row.*").select(spec.columns)


def get_rows_as_of(
    history_df: DataFrame, spec: TableSpec, timestamps: Sequence[datetime]
) -> DataFrame:
    """Return the result of `get_latest_rows` as of each timestamp, with a leading `as_of` column.

    One aggregation and one join cover all timestamps; the history is not replicated for each.
    """
    valid_df = filter_valid_rows(history_df, spec)
    version = F.col(spec.version)
    effective_versions = [
        F.struct(
            as_of.alias("as_of"),
            F.max(F.when(version <= as_of, version)).alias(spec.version),
        )
        for as_of in map(wall_clock, sorted(set(timestamps)))
    ]
    valid_df = valid_df.filter(version <= wall_clock(max(timestamps)))
    versions_df = valid_df.groupBy(*spec.keys).agg(
        F.array(effective_versions).alias("_in_force")
    )
    return valid_df.join(
        versions_df.select(*spec.keys, F.inline("_in_force")), spec.identity
    ).select("as_of", *spec.columns)


def find_superseded_rows(
    history_df: DataFrame, spec: TableSpec, cutoff: datetime
) -> DataFrame:
    """Return the rows superseded by a later version of their key at or before `cutoff`."""
    version = F.col(spec.version)
    up_to_cutoff_df = history_df.filter(version <= wall_clock(cutoff))
    joined_df = lookup_join(
        up_to_cutoff_df,
        get_latest_versions(up_to_cutoff_df, spec, "_in_force"),
        spec.keys,
    )
    return joined_df.filter(version < F.col("_in_force")).drop("_in_force")
