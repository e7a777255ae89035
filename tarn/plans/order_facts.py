"""Publish order lines as a star schema in which every non-null foreign key has a matching dimension row."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarn.operators.joins import lookup_join
from tarn.session import run_concurrently
from tarn.sources import Source
from tarn.storage.lake import Lake
from tarn.storage.table import Snapshot, StoredTable

# Maps each dimension's source table to the fact table's foreign key, which references the dimension's first column.
DIMENSION_FOREIGN_KEYS = {
    "customer": "o_custkey",
    "part": "l_partkey",
    "supplier": "l_suppkey",
}


class StarSchema(NamedTuple):
    """The published fact table and its dimensions, keyed by source table name."""

    facts: Snapshot
    dimensions: Mapping[str, Snapshot]


def load(lake: Lake, source: Source) -> StarSchema:
    """Overwrite `derived/order_facts` with one row per order line, and `derived/<table>_dim` for each dimension.

    A line with no matching order has a null customer and date. A key missing from a dimension's source gets a row with
    null attributes and `is_placeholder` set. Facts are published last, so new facts never reference an unpublished row.
    """
    dimension_dfs = {
        name: source.read_undescribed(name) for name in DIMENSION_FOREIGN_KEYS
    }
    orders_df = source.read_undescribed("orders").select(
        F.col("o_orderkey").alias("l_orderkey"),
        "o_custkey",
        F.col("o_orderdate").cast("date").alias("order_date"),
    )
    order_lines_df = lookup_join(
        source.read_undescribed("lineitem"), orders_df, ["l_orderkey"], "left"
    )
    empty_snapshot = StoredTable(
        lake.spark, lake.path("derived", "order_facts"), order_lines_df.schema
    ).emptied()
    staged = empty_snapshot.table.stage(order_lines_df, rebalance=False)
    facts_df = staged.read()

    def publish_dimension(name: str) -> Snapshot:
        return lake.publish(
            f"{name}_dim",
            _add_placeholder_rows(
                dimension_dfs[name], facts_df.select(DIMENSION_FOREIGN_KEYS[name])
            ),
        )

    published = dict(
        zip(
            DIMENSION_FOREIGN_KEYS,
            run_concurrently(
                lake.spark,
                publish_dimension,
                DIMENSION_FOREIGN_KEYS,
                at_once=len(DIMENSION_FOREIGN_KEYS),
            ),
        )
    )
    return StarSchema(empty_snapshot.publish(add=staged), published)


def join_dimensions(star_schema: StarSchema) -> DataFrame:
    """Join each fact to its dimensions and count the matched placeholder rows in `placeholder_count`."""
    df = star_schema.facts.read().withColumn("placeholder_count", F.lit(0))
    updated_count = F.col("placeholder_count") + F.col("is_placeholder").eqNullSafe(
        True
    ).cast("int")
    for name, foreign_key in DIMENSION_FOREIGN_KEYS.items():
        dimension_df = star_schema.dimensions[name].read()
        df = lookup_join(
            df,
            dimension_df.withColumnRenamed(dimension_df.columns[0], foreign_key),
            [foreign_key],
            "left",
        )
        df = df.withColumn("placeholder_count", updated_count).drop("is_placeholder")
    return df


def _add_placeholder_rows(
    dimension_df: DataFrame, foreign_keys_df: DataFrame
) -> DataFrame:
    key = dimension_df.columns[0]
    missing_keys_df = (
        foreign_keys_df.toDF(key)
        .dropna()
        .distinct()
        .join(dimension_df.select(key), key, "left_anti")
    )
    existing_df = dimension_df.withColumn("is_placeholder", F.lit(False))
    return existing_df.unionByName(
        missing_keys_df.withColumn("is_placeholder", F.lit(True)),
        allowMissingColumns=True,
    )
