"""Split source rows into valid rows and those that downstream loads would drop, duplicate or reject."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarn.functions.rows import all_not_null
from tarn.operators.joins import lookup_join
from tarn.session import shuffle_partitions
from tarn.spec import TableSpec

COPIES_PER_CHUNK = 10_000


def count_duplicates(source_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return each distinct row with its occurrence count in `_copies`."""
    return source_df.groupBy(spec.columns).agg(F.count("*").alias("_copies"))


def split_by_outcome(
    counted_df: DataFrame, spec: TableSpec, reject_rules: Mapping[str, Column]
) -> tuple[DataFrame, DataFrame]:
    """Split the output of `count_duplicates` into accepted rows and rejected rows with an `outcome` column.

    The outcome is the first that applies: `null_key`, `null_version`, the name of a condition in
    `reject_rules`, `tied_version` (a different, otherwise valid row has the same key and version), and
    `repeat` (all but one copy of a duplicated row). Accepted rows are unique by key and version.
    """
    reject_rules = {
        "null_key": ~all_not_null(spec.keys),
        "null_version": F.col(spec.version).isNull(),
        **reject_rules,
    }
    checked_df = counted_df.withColumn(
        "_fault",
        F.coalesce(
            *[F.when(condition, name) for name, condition in reject_rules.items()]
        ),
    )
    is_valid = F.col("_fault").isNull()
    ties_df = (
        checked_df.filter(is_valid)
        .groupBy(spec.identity)
        .agg(F.count("*").alias("_variants"))
        .filter("_variants > 1")
    )
    classified_df = lookup_join(checked_df, ties_df, spec.identity, "left").withColumn(
        "_fault",
        F.coalesce("_fault", F.when(F.col("_variants").isNotNull(), "tied_version")),
    )
    rejected_df = classified_df.select(
        *spec.columns,
        F.coalesce("_fault", F.lit("repeat")).alias("outcome"),
        (F.col("_copies") - is_valid.cast("int")).alias("_copies"),
    )
    return classified_df.filter(is_valid).select(spec.columns), _expand_duplicates(
        rejected_df.filter("_copies > 0")
    )


def _expand_duplicates(counted_df: DataFrame) -> DataFrame:
    """Reverse `count_duplicates`. Heavily duplicated rows are distributed across tasks in chunks to avoid skew."""
    chunk_offsets = F.sequence(F.lit(0), F.col("_copies") - 1, F.lit(COPIES_PER_CHUNK))
    chunks_df = counted_df.withColumn("_start", F.explode(chunk_offsets))
    chunks_df = chunks_df.repartition(
        shuffle_partitions(counted_df.sparkSession), *chunks_df.columns
    )
    chunk_size = F.least(F.col("_copies") - F.col("_start"), F.lit(COPIES_PER_CHUNK))
    return chunks_df.withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), chunk_size))
    ).drop("_copies", "_start", "_copy")
