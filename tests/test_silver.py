from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tarn.errors import MergeConflictError, MissingTableError, SchemaError
from tarn.operators.merge import MergeCounts, MergeRules
from tarn.plans import bronze, silver
from tests.support import (
    ITEM,
    to_multiset,
    day,
    get_data_file_stats,
    items,
    rows_read,
    settings,
    make_source,
)

TIED_ROWS = [(2, "x", day(2), 10), (2, "y", day(2), 10)]


def test_full_load_keeps_ties_and_drops_rows_with_null_key_or_version(spark, lake):
    versions = [
        (1, "old", day(1), 10),
        (1, "new", day(2), None),
        (1, "undated", None, 10),
    ]
    history_df = items(
        spark,
        *versions,
        *TIED_ROWS,
        TIED_ROWS[0],
        (None, "no key", day(1), 10),
        (3, "no date", None, 10)
    )
    assert to_multiset(silver.load_full(lake, ITEM, history_df).read()) == to_multiset(
        [versions[1], *TIED_ROWS, TIED_ROWS[0]]
    )
    assert to_multiset(
        silver.load_full(lake, ITEM, history_df, settle_ties=True).read()
    ) == to_multiset([versions[1], TIED_ROWS[1]])


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_full_load_records_ties_only_at_latest_version(spark, lake, broadcast_bytes):
    unique = [(1, "new", day(2), None), (3, None, day(1), 10), (4, "dated", day(1), 10)]
    tied = [*TIED_ROWS, *[(5, "twice", day(1), 20)] * 2]
    dropped = [
        (1, "old", day(1), 10),
        (None, "no key", day(1), 10),
        (4, "undated", None, 10),
        (6, "", None, 10),
    ] * 2
    lake.bronze(ITEM).replace(
        items(spark, *unique, *tied, *dropped, (2, "old", day(1), 10))
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}):
        assert to_multiset(silver.load_full(lake, ITEM).read()) == to_multiset(
            unique + tied
        )
    assert to_multiset(lake.ties(ITEM).read()) == to_multiset(tied)
    assert to_multiset(
        silver.load_full(lake, ITEM, settle_ties=True).read()
    ) == to_multiset(unique + tied[1:3])
    assert lake.ties(ITEM).current().is_empty


def test_full_load_of_empty_history_records_no_ties(spark, lake):
    lake.bronze(ITEM).replace(items(spark))
    assert silver.load_full(lake, ITEM).is_empty and lake.ties(ITEM).current().is_empty


@pytest.mark.parametrize(("repeats", "scans"), [(0, 2), (1, 3)])
def test_full_load_scans_silver_only_to_fetch_tied_rows(spark, lake, repeats, scans):
    rows = [(n, "a", day(1), 10) for n in range(3000)]
    lake.bronze(ITEM).replace(items(spark, *rows, *rows[:repeats]))
    with rows_read(spark) as counts:
        silver.load_full(lake, ITEM)
    assert sum(counts) // len(rows) == scans


def test_merge_requires_prior_full_load(spark, lake):
    with pytest.raises(MissingTableError, match="full load"):
        silver.load_incremental(lake, ITEM, items(spark, *TIED_ROWS))


def test_merge_rewrites_only_changed_partitions(spark, lake):
    unmatched = (3, "stays", day(1), 30)
    unchanged = (4, "same", day(1), 30)
    before = lake.silver(ITEM).replace(
        items(
            spark,
            (1, "moves", day(5), 10),
            (2, "b", day(1), None),
            unmatched,
            unchanged,
        )
    )
    changed = [(1, None, day(2), 40), (2, "c", day(2), None)]
    merged = silver.load_incremental(lake, ITEM, items(spark, *changed, unchanged))
    assert to_multiset(merged.read()) == to_multiset([*changed, unmatched, unchanged])
    assert silver.get_merge_counts(merged) == MergeCounts(
        matched_rows=3, altered_keys=2
    )
    assert merged.in_partitions(["10"]).is_empty
    assert (
        get_data_file_stats(merged.in_partitions(["30"]))
        == get_data_file_stats(before.in_partitions(["30"]))
        != {}
    )

    rerun = silver.load_incremental(lake, ITEM, items(spark, *changed, unchanged))
    assert get_data_file_stats(rerun) == get_data_file_stats(merged)


def test_conflicting_candidates_are_recorded_and_fail_strict_merge(spark, lake):
    existing = (2, "stored", day(1), 10)
    new = (5, "new", day(1), 10)
    before = lake.silver(ITEM).replace(items(spark, existing))
    with pytest.raises(MergeConflictError, match="2 candidate rows"):
        silver.load_incremental(lake, ITEM, items(spark, *TIED_ROWS, new), strict=True)
    assert lake.silver(ITEM).current() == before
    assert to_multiset(lake.conflicts(ITEM).read()) == to_multiset(TIED_ROWS)

    assert to_multiset(
        silver.load_incremental(lake, ITEM, items(spark, *TIED_ROWS, new)).read()
    ) == to_multiset([existing, new])
    assert to_multiset(lake.conflicts(ITEM).read()) == to_multiset(TIED_ROWS)

    silver.load_incremental(
        lake, ITEM, items(spark, *TIED_ROWS, (2, "settled", day(3), 10)), strict=True
    )
    assert lake.conflicts(ITEM).read().isEmpty()


@pytest.mark.parametrize("columns", [["id"], ["note", "nope"], []])
def test_update_columns_must_be_existing_non_key_columns(spark, lake, columns):
    lake.silver(ITEM).at(0).publish()
    with pytest.raises(SchemaError, match="cannot update"):
        silver.load_incremental(
            lake, ITEM, items(spark), MergeRules(update_columns=columns)
        )


def test_merge_preserves_target_columns_missing_from_spec(spark, lake):
    wide_df = items(spark, (1, "a", day(1), 10)).withColumn("colour", F.lit("red"))
    lake.silver(replace(ITEM, schema=wide_df.schema)).replace(wide_df)
    merged = silver.load_incremental(
        lake, ITEM, items(spark, (1, "b", day(2), 10), (2, "c", day(2), 10))
    )
    assert to_multiset(merged.read()) == to_multiset(
        [(1, "b", day(2), 10, "red"), (2, "c", day(2), 10, None)]
    )


def test_new_only_merge_accounts_for_existing_history(spark, lake):
    history = [
        (1, "a", day(5), 10),
        *TIED_ROWS,
        (3, "c", day(1), 10),
        (4, "d", day(1), 10),
    ]
    bronze.load_full(lake, ITEM, make_source(spark, *history))
    silver.load_full(lake, ITEM)
    late = (1, "late", day(1), 10)
    newer = (3, "e", day(2), 20)
    tied = (4, "f", day(1), 10)
    new = (5, "g", day(1), 10)
    bronze.load_incremental(
        lake, ITEM, make_source(spark, late, newer, tied, new), bronze.MatchMode.CONTENT
    )
    merged = silver.load_incremental(lake, ITEM, new_only=True)
    assert to_multiset(merged.read()) == to_multiset(
        [history[0], *TIED_ROWS, newer, history[-1], new]
    )
    conflicts = to_multiset([*TIED_ROWS, history[-1], tied])
    assert to_multiset(lake.conflicts(ITEM).read()) == conflicts

    for new_only in (True, False):
        with pytest.raises(MergeConflictError, match="4 candidate rows"):
            silver.load_incremental(lake, ITEM, new_only=new_only, strict=True)
        assert to_multiset(lake.conflicts(ITEM).read()) == conflicts
    duplicates = [(6, "twin", day(1), 10)] * 2
    bronze.load_incremental(
        lake, ITEM, make_source(spark, (4, "settled", day(2), 10), *duplicates)
    )
    for expected in (TIED_ROWS, TIED_ROWS + duplicates):
        assert (
            silver.get_merge_counts(
                silver.load_incremental(lake, ITEM, new_only=True)
            ).matched_rows
            <= 1
        )
        assert to_multiset(lake.conflicts(ITEM).read()) == to_multiset(expected)


@pytest.mark.parametrize(
    "meanwhile", ["bronze shrinks", "silver is replaced", "other rules", "deletes"]
)
def test_new_only_merge_falls_back_to_full_history_when_unsafe(spark, lake, meanwhile):
    old = (1, "old", day(1), 10)
    new = (1, "new", day(2), 20)
    bronze_snapshot = lake.bronze(ITEM).replace(items(spark, old, new))
    expected = new
    silver.load_full(lake, ITEM)
    if meanwhile == "bronze shrinks":
        bronze_snapshot.publish(drop=bronze_snapshot.in_partitions(["20"]))
        expected = old
    elif meanwhile == "deletes":
        silver.load_incremental(lake, ITEM, living=items(spark))
    else:
        lake.silver(ITEM).replace(items(spark, (1, "future", day(9), 10)))
    if meanwhile == "other rules":
        silver.load_incremental(lake, ITEM, rules=MergeRules(only_newer=True))
    assert to_multiset(
        silver.load_incremental(lake, ITEM, new_only=True).read()
    ) == to_multiset([expected])
