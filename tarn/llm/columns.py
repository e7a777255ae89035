"""Helpers for adding derived columns to a DataFrame without colliding with its existing columns."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarn.operators.joins import lookup_join

DeriveColumnsFn = Callable[[Column], Mapping[str, Column]]


def document_key() -> Column:
    """Return a composite document key: `doc_id`, plus a hash of the text in case an id is null or duplicated."""
    return F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("text_hash")
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`, so Spark does not recompute it for every element of an array."""
    return F.transform(F.array(value), func)[0]


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of ASCII whitespace within a line with one space. Most texts can skip the regex."""
    needs_collapse = F.greatest(
        *[text.contains(whitespace) for whitespace in ("  ", "\t", "\v", "\f", "\r")]
    )
    return F.when(needs_collapse, F.regexp_replace(text, r"[^\S\n]+", " ")).otherwise(
        text
    )


def with_derived_columns(
    df: DataFrame, value: Column, derive_fn: DeriveColumnsFn
) -> DataFrame:
    """Compute `value` once per row, and add or replace the columns that `derive_fn` derives from it."""
    temp_col = _temp_column_name()
    return (
        df.withColumn(temp_col, value)
        .withColumns(dict(derive_fn(F.col(temp_col))))
        .drop(temp_col)
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add or replace a column for each field of a struct."""
    field_names = df.select(struct).schema[0].dataType.fieldNames()
    return with_derived_columns(
        df, struct, lambda value: {name: value[name] for name in field_names}
    )


def apply_lookup(
    df: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    apply_fn: Callable[[DataFrame, Column], DataFrame],
) -> DataFrame:
    """Left join `df` on `key` to the first column of `lookup_df`, which must be unique, and call `apply_fn`.

    `apply_fn` receives the joined DataFrame and the other lookup columns as one struct, which is null for unmatched rows.
    """
    key_col = _temp_column_name()
    match_col = _temp_column_name()
    packed_df = lookup_df.select(
        lookup_df[0].alias(key_col), F.struct(lookup_df.columns[1:]).alias(match_col)
    )
    joined_df = lookup_join(df.withColumn(key_col, key), packed_df, [key_col], "left")
    return apply_fn(joined_df, F.col(match_col)).drop(key_col, match_col)


def _temp_column_name() -> str:
    return f"_{uuid.uuid4().hex}"
