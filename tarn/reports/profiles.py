"""Exact table profiling. Functions that take `layers` compare the named copies of a table in a single query plan."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from tarn.functions.frames import names_to_dataframe, union_with_source_label
from tarn.functions.rows import all_not_null, alias_columns, coalesce_to_zero
from tarn.spec import TableSpec


def partition_counts(layers: Mapping[str, DataFrame], spec: TableSpec) -> DataFrame:
    """Return the row count, distinct non-null key count and version range for each partition of each layer."""
    return (
        union_with_source_label("layer", layers, spec.columns)
        .groupBy("layer", F.col(spec.partition).alias("partition_value"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(*spec.keys).alias("key_count"),
            F.min(spec.version).alias("oldest"),
            F.max(spec.version).alias("newest"),
        )
    )


def key_quality(layers: Mapping[str, DataFrame], spec: TableSpec) -> DataFrame:
    """Return one row of metrics per layer, checking the loads' assumption that (key, version) is non-null and unique.

    Uses a single scan, aggregated first by distinct row, then by version, then by key.
    """
    df = union_with_source_label("layer", layers, spec.columns)
    row_counts = df.groupBy(df.columns).agg(F.count("*").alias("_rows"))
    version_stats = row_counts.groupBy("layer", *spec.identity).agg(
        F.sum("_rows").alias("_rows"), F.count("*").alias("_variants")
    )

    has_key = all_not_null(spec.keys)
    is_valid = all_not_null(spec.identity)
    num_rows = F.col("_rows")
    num_variants = F.col("_variants")
    additive_metrics = {
        "row_count": F.sum(num_rows),
        "null_key_rows": F.sum(F.when(~has_key, num_rows)),
        "null_version_rows": F.sum(F.when(has_key & ~is_valid, num_rows)),
        "key_count": F.max(F.when(is_valid, 1)),
        "version_count": F.count_if(is_valid),
        "surplus_rows": F.sum(F.when(is_valid, num_rows - num_variants)),
        "tied_versions": F.count_if(is_valid & (num_variants > 1)),
    }
    key_stats = version_stats.groupBy("layer", *spec.keys).agg(
        *alias_columns(additive_metrics),
        F.sum(F.when(is_valid, num_rows)).alias("_key_rows"),
    )

    totals = {name: coalesce_to_zero(F.sum(name)) for name in additive_metrics}
    return (
        key_stats.unionByName(
            names_to_dataframe(df.sparkSession, "layer", layers),
            allowMissingColumns=True,
        )
        .groupBy("layer")
        .agg(
            *alias_columns(totals),
            coalesce_to_zero(F.max("_key_rows")).alias("max_key_rows"),
        )
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Return each column's row count, null count, distinct count, top value frequency and maximum length.

    Grouping sets count the values of all columns in one scan while preserving each column's type.
    """
    columns = df.columns
    length_columns = [
        column.name
        for column in df.schema
        if isinstance(column.dataType, (StringType, BinaryType))
    ]
    value_counts = df.groupingSets([[name] for name in columns], *columns).agg(
        F.coalesce(*[F.when(F.grouping(name) == 0, name) for name in columns]).alias(
            "_column"
        ),
        F.count("*").alias("_rows"),
    )
    # In each grouping set, every column except the grouped one is null.
    value_counts = value_counts.select(
        F.col("_column").alias("column_name"),
        "_rows",
        F.greatest(F.lit(False), *[F.col(name).isNotNull() for name in columns]).alias(
            "_filled"
        ),
        F.coalesce(*[F.length(name) for name in length_columns], F.lit(None))
        .cast("bigint")
        .alias("_length"),
    )
    is_not_null = F.col("_filled")
    return (
        value_counts.unionByName(
            names_to_dataframe(df.sparkSession, "column_name", columns),
            allowMissingColumns=True,
        )
        .groupBy("column_name")
        .agg(
            coalesce_to_zero(F.sum("_rows")).alias("row_count"),
            coalesce_to_zero(F.sum(F.when(~is_not_null, F.col("_rows")))).alias(
                "null_count"
            ),
            F.count_if(is_not_null).alias("distinct_count"),
            coalesce_to_zero(F.max(F.when(is_not_null, F.col("_rows")))).alias(
                "top_count"
            ),
            F.max("_length").alias("max_length"),
        )
    )
