import math
from datetime import date

from pyspark.sql import functions as F

from tarn.plans import imports, order_facts
from tarn.queries import get_query_sql, warehouse
from tarn.sources.frames import FrameSource
from tests.support import assert_equals_sql, to_multiset, day, make_df


def test_import_preserves_edge_case_tables_and_keeps_existing_rows_on_failure(
    spark, lake
):
    rows = [("é😀", [2, None, 1], math.inf), ("", [], None), (None, None, 0.0)]
    edge_case_df = make_df(spark, "`a.b` string, list array<int>, x double", rows)
    imports.import_tables(lake, FrameSource({"failing": edge_case_df}), ["failing"])
    source = FrameSource(
        {
            "failing": edge_case_df.filter(F.raise_error("gone").isNull()),
            "odd": edge_case_df,
            "empty": edge_case_df.limit(0),
        }
    )
    imported, failed = imports.import_tables(lake, source, ["failing", "odd", "empty"])
    assert list(failed) == ["failing"]
    assert to_multiset(
        spark.read.parquet(lake.path("bronze", "failing")).select("x")
    ) == to_multiset(edge_case_df.select("x"))
    assert to_multiset(imports.profile_columns(imported)) == to_multiset(
        [
            ("odd", "a.b", 1, 3, 1, 2),
            ("odd", "list", 2, 3, 1, 3),
            ("odd", "x", 3, 3, 1, None),
        ]
        + [
            ("empty", "a.b", 1, 0, 0, 0),
            ("empty", "list", 2, 0, 0, 0),
            ("empty", "x", 3, 0, 0, None),
        ]
    )


def test_missing_dimension_keys_get_placeholders_and_no_fact_rows_are_dropped(
    spark, lake
):
    line_items = [(1, 1, 1), (2, 9, 9), (2, 9, 9), (3, None, 1)]
    tables = {
        "lineitem": make_df(
            spark, "l_orderkey bigint, l_partkey bigint, l_suppkey bigint", line_items
        ),
        "orders": make_df(
            spark,
            "o_orderkey bigint, o_custkey bigint, o_orderdate timestamp_ntz",
            [(1, 1, day(2)), (2, 9, None)],
        ),
        **{
            name: make_df(spark, f"id bigint, {name} string", [(1, "real")])
            for name in order_facts.DIMENSION_FOREIGN_KEYS
        },
    }
    star_schema = order_facts.load(lake, FrameSource(tables))
    assert to_multiset(star_schema.dimensions["part"].read()) == to_multiset(
        [(1, "real", False), (9, None, True)]
    )
    assert to_multiset(
        order_facts.join_dimensions(star_schema).select(
            "l_orderkey", "order_date", "placeholder_count"
        )
    ) == to_multiset(
        [(1, date(2024, 1, 2), 0), (2, None, 3), (2, None, 3), (3, None, 0)]
    )


def test_order_facts_match_reference_sql(spark, sample_tables):
    facts_df = warehouse.order_facts_load(spark, sample_tables)
    assert_equals_sql(
        facts_df, get_query_sql(warehouse.order_facts_load), sample_tables
    )
