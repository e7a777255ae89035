"""Row-level column expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(operator.and_, conditions)


def all_not_null(columns: Sequence[str]) -> Column:
    """Return a condition that is true when all of the columns are non-null."""
    return all_of(F.col(name).isNotNull() for name in columns)


def extract_struct_fields(
    struct_column: str, field_names: Sequence[str]
) -> list[Column]:
    """Return the given fields of a struct column as top-level columns."""
    return [F.col(f"{struct_column}.{name}").alias(name) for name in field_names]


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def is_distinct_from(left: Column, right: Column) -> Column:
    """Test for null-safe inequality, treating two nulls as equal. Structs are compared field by field."""
    return ~left.eqNullSafe(right)


def coalesce_to_zero(count: Column | str) -> Column:
    """Replace a null count with 0 and cast it to bigint."""
    return F.coalesce(count, F.lit(0)).cast("bigint")


def quoted_col(name: str) -> Column:
    """Reference a column by its exact name, quoted so that it may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")
