"""Encode and decode partition values in directory names.

Spark writes both the empty string and the literal `__HIVE_DEFAULT_PARTITION__` to the null partition's directory.
These two values are escaped with a leading tilde, as is any value that would collide with an escaped form. All other
values are stored exactly as Spark would store them.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's placeholder for a null partition value in directory names.
NULL_PARTITION_LABEL = "__HIVE_DEFAULT_PARTITION__"


def escape_partition_value(value: Column) -> Column:
    """Prefix a string with a tilde if it would otherwise be read back as null or as an escaped value."""
    return F.when(_needs_escaping(value), F.concat(F.lit("~"), value)).otherwise(value)


def unescape_partition_value(escaped_value: Column) -> Column:
    """Reverse `escape_partition_value`."""
    return F.when(
        _needs_escaping(escaped_value), F.substr(escaped_value, F.lit(2))
    ).otherwise(escaped_value)


def get_partition_label(entry: str) -> str:
    """Return an entry's partition label, e.g. "7" for `_write=load-3f2a/territoryid=7`.

    Entries of an unpartitioned table have an empty label.
    """
    _, *partition_dirs = entry.split("/")
    return unquote(partition_dirs[0].partition("=")[2]) if partition_dirs else ""


def _needs_escaping(value: Column) -> Column:
    return F.ltrim(value, F.lit("~")).isin("", NULL_PARTITION_LABEL)
