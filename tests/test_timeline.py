"""Time-sliced windows must return the same results as regular windows, regardless of slice boundaries."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tarn.operators.timeline import Timeline
from tests.support import to_multiset, day, make_df

SCHEMA = "id int, at timestamp_ntz, value int"


def random_rows(seed, count):
    """Generate rows with two hot keys, one very common timestamp, timestamps a microsecond apart, and nulls in every column."""
    rng = random.Random(seed)
    times = (
        [day(1) + timedelta(microseconds=n) for n in range(60)]
        + [day(2)] * 40
        + [day(3), day(4), None, None]
    )
    ids = [1] * 12 + [2] * 6 + [None, None, *range(3, 9)]
    return [
        (rng.choice(ids), rng.choice(times), rng.choice([None, 1, 2, 3]))
        for _ in range(count)
    ]


@pytest.fixture(
    params=[4, 40, 10_000], ids=["all keys cut", "hot keys cut", "no key cut"]
)
def slice_rows(request):
    return request.param


def test_previous_rows_and_periods(spark, slice_rows):
    raw_rows = random_rows(1, 400)
    versions = sorted(
        {row[:2]: row for row in raw_rows if None not in row[:2]}.values()
    )
    timeline = Timeline(make_df(spark, SCHEMA, raw_rows), ["id"], "at", slice_rows)
    lagged_df = timeline.with_previous(make_df(spark, SCHEMA, versions), ["value"])
    result_df = timeline.with_periods(lagged_df.filter("value = 1"))

    expected = []
    for key in {row[0] for row in versions}:
        key_versions = [row for row in versions if row[0] == key]
        filtered_pairs = [
            (row, previous)
            for row, previous in zip(key_versions, [(key, None, None), *key_versions])
            if row[2] == 1
        ]
        end_times = [row[1] for row, _ in filtered_pairs[1:]] + [None]
        expected += [
            (*row[:2], *previous[1:], n + 1, end_times[n])
            for n, (row, previous) in enumerate(filtered_pairs)
        ]
    columns = [
        "id",
        "at",
        "_previous.at AS before",
        "_previous.value",
        "_number",
        "_until",
    ]
    assert to_multiset(result_df.selectExpr(columns)) == to_multiset(expected)


def test_as_of_join(spark, slice_rows):
    left_rows = random_rows(2, 400)
    version_rows = random_rows(3, 120)
    left_df = make_df(spark, SCHEMA, left_rows).repartition(5)
    versions_df = make_df(spark, SCHEMA, version_rows)
    timeline = Timeline(left_df.union(versions_df), ["id"], "at", slice_rows)
    joined_df = timeline.as_of_join(
        left_df, versions_df, F.struct("at", "value"), "found"
    )

    def get_version_as_of(key, as_of):
        candidates = [
            row[1:]
            for row in version_rows
            if None not in (key, as_of, row[1]) and row[0] == key and row[1] <= as_of
        ]
        return max(
            candidates, key=lambda row: (row[0], row[1] or 0), default=(None, None)
        )

    result_df = joined_df.selectExpr(
        "id", "at", "value", "found.at AS found_at", "found.value AS found_value"
    )
    assert to_multiset(result_df) == to_multiset(
        (*row, *get_version_as_of(*row[:2])) for row in left_rows
    )


def test_as_of_join_returns_null_for_hot_key_with_only_null_timestamps(spark):
    df = make_df(spark, SCHEMA, [(1, None, 1)] * 20)
    joined_df = Timeline(df, ["id"], "at", 4).as_of_join(
        df, df, F.struct("at"), "found"
    )
    assert to_multiset(joined_df) == {(1, None, 1, None): 20}
