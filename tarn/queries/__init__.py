"""Jobs and reports exposed as functions of `(spark, data_dir)` that run on a folder of exported tables.

They show a job's effect on a lake without modifying that lake: all writes go to a new trial lake under
`spark.checkpoint.dir`, which is retained so the result can be read. Most functions have a `.sql` file of the
same name with the equivalent DuckDB query, and the tests check that both return the same result.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def get_query_sql(query: Query) -> str:
    """Return a query's equivalent SQL, written against views of the exported tables."""
    return Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql").read_text()
