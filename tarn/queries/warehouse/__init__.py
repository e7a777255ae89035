"""Jobs for a sales database whose tables have no predefined specs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarn.errors import PartialFailureError
from tarn.plans import imports, order_facts
from tarn.queries.exports import Exports
from tarn.sources.files import FileSource

SALES_TABLES = (
    "region",
    "nation",
    "customer",
    "supplier",
    "part",
    "orders",
    "lineitem",
    "events",
    "embeddings",
)


def import_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import every sales table into Bronze and return a profile of the imported columns."""
    data = Exports(spark, data_dir)
    source = FileSource(spark, data.path("{table}"))
    imported, failures = imports.import_tables(
        data.trial_lake(), source, SALES_TABLES, tables_at_once=4
    )
    if failures:
        raise PartialFailureError(failures)
    return imports.profile_columns(imported)


def order_facts_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema and return each order line with one attribute from each of its three dimensions."""
    data = Exports(spark, data_dir)
    star_schema = order_facts.load(
        data.trial_lake(), FileSource(spark, data.path("{table}"))
    )
    return order_facts.join_dimensions(star_schema).select(
        *(
            "l_orderkey",
            "l_linenumber",
            "order_date",
            "o_custkey",
            "l_partkey",
            "l_suppkey",
        ),
        *(
            "l_quantity",
            "l_extendedprice",
            "l_discount",
            "c_mktsegment",
            "p_brand",
            "s_name",
            "placeholder_count",
        ),
    )
