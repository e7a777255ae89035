"""Validate a source's schema against its `TableSpec` and conform data to the declared schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, StringType, StructField, StructType

from tarn.errors import MissingColumnsError
from tarn.spec import TableSpec

ColumnPairs = list[tuple[StructField, StructField]]


def match_columns(
    source_schema: StructType, spec: TableSpec, keep_added: bool = False
) -> ColumnPairs:
    """Return (source, target) field pairs, matched by name regardless of case or position.

    Raises `MissingColumnsError` if the source lacks a declared column, because Spark would read it as all null.
    """
    unmatched = {column.name.lower(): column for column in source_schema}
    missing = [name for name in spec.columns if name.lower() not in unmatched]
    if missing:
        raise MissingColumnsError(spec.name, missing)
    field_pairs = [
        (unmatched.pop(target.name.lower()), target) for target in spec.schema
    ]
    if keep_added:
        field_pairs += [
            (column, StructField(name, column.dataType))
            for name, column in unmatched.items()
        ]
    return field_pairs


def conform_to_schema(
    df: DataFrame, spec: TableSpec, keep_added: bool = False
) -> DataFrame:
    """Rename, reorder and cast columns to the declared schema. If `keep_added` is set, append undeclared columns."""
    return df.select(
        [
            _cast_strict(source, target)
            for source, target in match_columns(df.schema, spec, keep_added)
        ]
    )


def _cast_strict(source: StructField, target: StructField) -> Column:
    """Cast a column to its declared type. An invalid or lossy cast fails the load instead of altering the value."""
    value = F.col(f"`{source.name}`")
    if source.dataType != target.dataType:
        converted = value.try_cast(target.dataType)
        is_valid = converted.isNotNull()
        if not isinstance(source.dataType, StringType) and isinstance(
            target.dataType, (NumericType, DateType)
        ):
            is_valid = converted.try_cast(source.dataType).eqNullSafe(value)
        cast_error = F.raise_error(
            f"a source value does not fit {target.simpleString()}"
        )
        value = F.when(value.isNotNull() & ~is_valid, cast_error).otherwise(converted)
    return value.alias(target.name)
