"""Helpers for building and combining DataFrames entirely in the JVM."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimiser knows is empty, so it can eliminate joins against it."""
    return (
        spark.range(0)
        .select([F.lit(None).cast(f.dataType).alias(f.name) for f in schema])
        .limit(0)
    )


def names_to_dataframe(
    spark: SparkSession, column: str, names: Iterable[str]
) -> DataFrame:
    """Return one row per name. Union it with an aggregation's input to include groups that have no other rows."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(names))).alias(column)
    )


def prepend_labels(df: DataFrame, **labels: str) -> DataFrame:
    """Prepend a literal string column for each label."""
    return df.select(*[F.lit(value).alias(name) for name, value in labels.items()], "*")


def union_by_name(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union the DataFrames by column name. With `fill_missing`, missing columns are filled with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, fill_missing), dfs)


def union_with_source_label(
    label_column: str, dfs_by_name: Mapping[str, DataFrame], keep: Sequence[str]
) -> DataFrame:
    """Union the `keep` columns of the DataFrames, prepending a column that names each row's source DataFrame.

    Aggregating the result compares tables in a single shuffle that hot keys cannot skew, whereas a join needs two.
    """
    return union_by_name(
        df.select(F.lit(name).alias(label_column), *keep)
        for name, df in dfs_by_name.items()
    )
