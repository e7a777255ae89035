from datetime import timedelta

from tarn.reports.change_log import schedule_coverage, suspect_changes
from tarn.sources.change_log import change_log_schema
from tests.support import ITEM, to_multiset, day, make_df, items


def make_change_log(spark, *changes):
    """Build a change log from (hours after midnight, change type, id, version) tuples, emitting each change twice."""
    rows = [
        (
            change_id,
            day(20) + timedelta(hours=hours),
            ITEM.name,
            change_type,
            key,
            None,
            version,
            None,
        )
        for change_id, (hours, change_type, key, version) in enumerate(changes)
    ]
    return make_df(spark, change_log_schema([ITEM]), rows[::-1] * 2)


def test_each_change_is_validated_against_preceding_row_state(spark):
    extract_df = items(
        spark, (1, "a", day(5), 10), (1, "older", day(1), 10), (2, "undated", None, 10)
    )
    change_log_df = make_change_log(
        spark,
        (0, "update", 1, day(5)),
        (0, "update", 1, day(4)),
        (0, "delete", 1, None),
        (0, "update", 1, day(6)),
        (0, "insert", 2, day(6)),
        (0, "update", 2, None),
        (0, "insert", 3, day(1)),
        (0, "delete", 4, None),
        (0, "update", None, day(1)),
    )
    assert dict(
        suspect_changes(extract_df, change_log_df, ITEM)
        .select("change_id", "finding")
        .collect()
    ) == {
        0: "same_version",
        1: "older_version",
        3: "key_missing",
        4: "key_exists",
        5: "undated",
        7: "key_missing",
    }


def test_write_is_missed_if_row_changes_again_before_next_load(spark):
    overwritten = [
        (0, "insert", 1, day(1)),
        (0.5, "update", 1, day(2)),
        (1, "update", 1, day(3)),
    ]
    deleted_later = [
        (2, "insert", 2, day(1)),
        (23, "delete", 2, None),
        (24, "insert", 2, day(2)),
    ]
    coverage_df = schedule_coverage(
        items(spark),
        make_change_log(spark, *overwritten, *deleted_later),
        ITEM,
        every_hours=[24, 1],
    )
    assert to_multiset(coverage_df) == to_multiset([(1, 5, 1, 0), (24, 5, 3, 0)])


def test_write_is_skipped_if_version_is_already_stored(spark):
    already_stored = [(0, "update", 1, day(1))]
    repeated = [(hour, "update", 2, day(2)) for hour in range(3)]
    change_log_df = make_change_log(
        spark,
        *already_stored,
        *repeated,
        (0, "update", 3, None),
        (1, "update", 3, None)
    )
    coverage_df = schedule_coverage(
        items(spark, (1, "a", day(1), 10)), change_log_df, ITEM, every_hours=[1, 24]
    )
    assert to_multiset(coverage_df) == to_multiset([(1, 6, 0, 3), (24, 6, 3, 1)])
