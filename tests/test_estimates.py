"""Test approximate aggregations against exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tarn import TABLES
from tarn.queries import history
from tarn.reports.estimates import hot_keys
from tests.support import to_multiset, connect_duckdb

DATASET_FIXTURES = ["large_tables", "awkward_tables", "empty_tables"]


def bronze_rows(data_dir, spec, columns):
    return (
        connect_duckdb(data_dir)
        .sql(f"SELECT {', '.join(columns)} FROM bronze_{spec.name}")
        .fetchall()
    )


@pytest.mark.parametrize("tables", DATASET_FIXTURES)
def test_approx_cardinalities_are_within_three_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact = {}
    for spec in TABLES:
        rows_by_partition = defaultdict(list)
        for partition, *key_and_version in bronze_rows(
            data_dir, spec, [spec.partition, *spec.identity]
        ):
            rows_by_partition[partition].append(tuple(key_and_version))
        for partition, rows in rows_by_partition.items():
            keys = {row[:-1] for row in rows if None not in row[:-1]}
            exact[spec.name, partition, len(rows)] = (
                len(keys),
                len({row for row in rows if None not in row}),
            )
    estimated = {
        row[:3]: row[3:]
        for row in history.approx_history_cardinality(spark, data_dir).collect()
    }
    assert estimated.keys() == exact.keys()
    for partition, counts in exact.items():
        assert estimated[partition] == pytest.approx(counts, rel=0.03, abs=1)


@pytest.mark.parametrize("tables", DATASET_FIXTURES)
def test_approx_lifetime_percentiles_are_observed_values_within_rank_tolerance(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    estimated = {
        row[:2]: row[2:]
        for row in history.approx_version_lifetimes(spark, data_dir).collect()
    }
    for spec in TABLES:
        versions = sorted(
            {
                row
                for row in bronze_rows(data_dir, spec, spec.identity)
                if None not in row
            }
        )
        version_pairs = [
            (old[-1], new[-1])
            for old, new in pairwise(versions)
            if old[:-1] == new[:-1]
        ]
        lifetimes = sorted(
            (new - old) // timedelta(seconds=1) for old, new in version_pairs
        )
        for percentile in (50, 90, 99) if lifetimes else ():
            count, lifetime = estimated.pop((spec.name, percentile))
            tolerance = 0.001 * count + 1
            assert count == len(lifetimes) and lifetime in lifetimes
            assert (
                bisect_left(lifetimes, lifetime) + 1 - tolerance
                <= count * percentile / 100
                <= bisect_right(lifetimes, lifetime) + tolerance
            )
    assert not estimated


def test_detects_hot_keys_in_high_cardinality_columns(spark):
    id_col = F.col("id")
    skewed_col = (
        F.when(id_col % 100 == 0, -1)
        .when(id_col < 1010, -2)
        .when(id_col >= 60_000, None)
        .otherwise(id_col)
    )
    df = spark.range(0, 100_000, 1, 7).select(skewed_col.alias("a"), id_col.alias("b"))
    assert to_multiset(hot_keys(df, ["a", "b"])) == to_multiset([("a", -1, 1000)])
    assert to_multiset(hot_keys(df, ["a", "b"], share=0.005)) == to_multiset(
        [("a", -1, 1000), ("a", -2, 999)]
    )
