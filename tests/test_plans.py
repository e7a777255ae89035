"""Test the physical plan properties (column pruning, shuffles, broadcasts) that jobs need to scale to large tables."""

import re

import pytest
from pyspark.sql import functions as F

from tarn import ADDRESS
from tarn.operators.joins import MAX_BROADCAST_VALUES, broadcast_if_small, lookup_join
from tarn.operators.merge import find_ambiguous_keys
from tarn.operators.versions import (
    find_duplicate_keys,
    find_missing_versions,
    deduplicate_by_key,
)
from tarn.queries.exports import Exports
from tarn.reports.history import validity_intervals
from tarn.tables import ADDRESS_FIELDS
from tests.support import get_physical_plan, settings


@pytest.fixture
def addresses(spark, sample_tables):
    """Yield address DataFrames by layer, with the auto-broadcast threshold too low for any table to qualify."""
    exports = Exports(spark, sample_tables)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        yield {
            layer: exports.read(layer, ADDRESS) for layer in ("src", "bronze", "silver")
        }


def count_shuffles(df):
    return len(re.findall(r"\bExchange ", get_physical_plan(df)))


def test_incremental_load_prunes_history_to_key_and_version_columns(addresses):
    plan = get_physical_plan(
        find_missing_versions(addresses["src"], addresses["bronze"], ADDRESS)
    )
    assert "ReadSchema: struct<addressid:bigint,modifieddate:timestamp_ntz>" in plan


def test_deduplication_and_ambiguous_key_detection_each_use_one_shuffle(addresses):
    assert count_shuffles(deduplicate_by_key(addresses["bronze"], ADDRESS)) == 1
    assert (
        count_shuffles(
            find_ambiguous_keys(addresses["silver"], addresses["bronze"], ADDRESS)
        )
        == 1
    )


def test_find_duplicate_keys_shuffles_once_with_at_most_two_versions_per_key_and_task(
    addresses,
):
    duplicate_keys_df = find_duplicate_keys(addresses["bronze"], ADDRESS)
    pre_shuffle_plan = get_physical_plan(duplicate_keys_df).partition("Exchange ")[2]
    assert (
        count_shuffles(duplicate_keys_df) == 1
        and "row_number(), 2, Partial" in pre_shuffle_plan
    )
    assert (
        "ReadSchema: struct<addressid:bigint,modifieddate:timestamp_ntz>"
        in pre_shuffle_plan
    )


def test_validity_intervals_use_one_shuffle_and_no_join_without_hot_keys(addresses):
    intervals_df = validity_intervals(addresses["bronze"], ADDRESS, ADDRESS_FIELDS)
    assert count_shuffles(intervals_df) == 1 and "Join" not in get_physical_plan(
        intervals_df
    )


@pytest.mark.parametrize(
    ("value", "row_count", "is_broadcast"),
    [
        (True, 100, True),
        (True, MAX_BROADCAST_VALUES, False),
        ("text of any length", 100, False),
    ],
)
def test_only_small_fixed_width_dataframes_are_broadcast(
    addresses, value, row_count, is_broadcast
):
    lookup_df = addresses["silver"].select("addressid", F.lit(value).alias("fact"))
    joined_df = lookup_join(
        addresses["bronze"], broadcast_if_small(lookup_df, row_count), ADDRESS.keys
    )
    assert ("BroadcastExchange" in get_physical_plan(joined_df)) == is_broadcast
