"""Property-based tests of the version and merge operators against row-by-row Python reference implementations."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tarn.operators.merge import MergeRules, plan_merge
from tarn.operators.versions import get_latest_rows, find_missing_versions
from tarn.storage.scratch import Scratch
from tests.support import ITEM, to_multiset, day, items

IDS = st.integers(1, 6)
DAYS = st.sampled_from([day(1), day(2), day(3)])
NOTES = st.sampled_from([None, "", "a", "B"])
PARTS = st.sampled_from([None, 0, 1])
NULLABLE_ROWS = st.lists(
    st.tuples(IDS | st.none(), NOTES, DAYS | st.none(), PARTS), min_size=15, max_size=40
)
STORED_ROWS = st.lists(st.tuples(IDS, NOTES, DAYS, PARTS), min_size=3, max_size=8)
fast_hypothesis_settings = settings(
    max_examples=6, deadline=None, derandomize=True, database=None
)


def compute_expected_latest(history):
    valid_rows = [row for row in history if None not in (row[0], row[2])]
    return [
        row
        for row in valid_rows
        if row[2] == max(other[2] for other in valid_rows if other[0] == row[0])
    ]


def compute_expected_merge(stored, history, rules, living):
    candidates_by_key = {}
    for row in compute_expected_latest(history):
        candidates_by_key.setdefault(row[0], []).append(row)
    if rules.settle_ties:
        candidates_by_key = {
            k: [max(rows, key=lambda row: [(v is not None, v) for v in row])]
            for k, rows in candidates_by_key.items()
        }
    result = [
        row
        for key, rows in candidates_by_key.items()
        if key not in {old[0] for old in stored}
        for row in rows
    ]
    for old in stored:
        match candidates_by_key.get(old[0]):
            case [new] if new[2] > old[2] or not rules.only_newer:
                update_columns = rules.update_columns or ITEM.values
                result.append(
                    tuple(
                        n if name in update_columns else o
                        for name, o, n in zip(ITEM.columns, old, new)
                    )
                )
            case _:
                result.append(old)
    return [
        row
        for row in result
        if living is None or row[0] in {source_row[0] for source_row in living}
    ]


def run_and_verify_merge(
    spark, stored, history, rules=MergeRules(), living=None, earlier=None
):
    """Return the merged rows after asserting that the plan's change feed and counts are consistent with them."""
    target_df = items(spark, *stored)
    history = items(spark, *history).repartition(3)
    living, earlier = (
        None if rows is None else items(spark, *rows) for rows in (living, earlier)
    )
    with Scratch(spark) as scratch:
        plan = plan_merge(target_df, history, ITEM, scratch, rules, living, earlier)
        result = to_multiset(plan.apply(target_df))
        changes = list(to_multiset(plan.changed_rows(target_df)).elements())

    def filter_changes(*change_types):
        return to_multiset(
            row for change_type, *row in changes if change_type in change_types
        )

    assert to_multiset(stored) + filter_changes(
        "insert", "update_after"
    ) == result + filter_changes("delete", "update_before")
    assert plan.counts.inserted_rows == filter_changes("insert").total()
    assert plan.counts.deleted_rows == filter_changes("delete").total()
    return result


@fast_hypothesis_settings
@given(source=NULLABLE_ROWS, history=NULLABLE_ROWS)
def test_find_missing_versions_matches_reference(spark, source, history):
    existing_versions = {
        (row[0], row[2]) for row in history if None not in (row[0], row[2])
    }
    missing_df = find_missing_versions(
        items(spark, *source), items(spark, *history), ITEM
    )
    assert to_multiset(missing_df) == to_multiset(
        row for row in source if (row[0], row[2]) not in existing_versions
    )


@fast_hypothesis_settings
@given(history=NULLABLE_ROWS)
def test_get_latest_rows_matches_reference(spark, history):
    assert to_multiset(get_latest_rows(items(spark, *history), ITEM)) == to_multiset(
        compute_expected_latest(history)
    )


@pytest.mark.parametrize(
    "rules",
    [
        MergeRules(),
        MergeRules(update_columns=("part",), only_newer=True),
        MergeRules(only_newer=True, settle_ties=True),
    ],
)
@fast_hypothesis_settings
@given(stored=STORED_ROWS, history=NULLABLE_ROWS, living=st.none() | STORED_ROWS)
def test_merge_matches_reference(spark, rules, stored, history, living):
    assert run_and_verify_merge(spark, stored, history, rules, living) == to_multiset(
        compute_expected_merge(stored, history, rules, living)
    )


@fast_hypothesis_settings
@given(stored=STORED_ROWS, history=NULLABLE_ROWS)
def test_merge_is_idempotent(spark, stored, history):
    merged_once = compute_expected_merge(stored, history, MergeRules(), None)
    assert run_and_verify_merge(spark, merged_once, history) == to_multiset(merged_once)


@fast_hypothesis_settings
@given(
    stored=STORED_ROWS,
    earlier=NULLABLE_ROWS,
    arrived=NULLABLE_ROWS,
    settle_ties=st.booleans(),
)
def test_incremental_merge_matches_full_history_merge(
    spark, stored, earlier, arrived, settle_ties
):
    rules = MergeRules(settle_ties=settle_ties)
    previously_merged = compute_expected_merge(stored, earlier, rules, None)
    expected = compute_expected_merge(previously_merged, earlier + arrived, rules, None)
    assert run_and_verify_merge(
        spark, previously_merged, arrived, rules, earlier=earlier
    ) == to_multiset(expected)
