"""Test which data files a copy-on-write update rewrites and which it leaves unchanged."""

from dataclasses import replace
from pathlib import Path

import pytest

from tarn.plans import rewrite, silver
from tests.support import ITEM, to_multiset, day, get_data_file_stats, items, settings

ROWS = [(n, "a b/%41+", day(1), 10 if n < 6 else None) for n in range(8)]


@pytest.fixture
def no_file_is_small(monkeypatch):
    monkeypatch.setattr(rewrite, "SMALL_FILE_BYTES", 0)


def write_two_rows_per_file(spark, table):
    df = items(spark, *ROWS).coalesce(1)
    return table.at(0).publish(add=table.stage(df, rebalance=False, rows_per_file=2))


def count_shared_files(left_snapshot, right_snapshot):
    return len(
        get_data_file_stats(left_snapshot).items()
        & get_data_file_stats(right_snapshot).items()
    )


@pytest.mark.parametrize("partition", ["part", "note", None])
def test_only_files_containing_removed_rows_are_rewritten(
    spark, lake, no_file_is_small, partition
):
    snapshot = initial_snapshot = write_two_rows_per_file(
        spark, replace(lake.silver(ITEM), path=f"{lake.root}/a b", partition=partition)
    )
    remaining_rows = list(ROWS)
    for row_index, unchanged_file_count in ((0, 3), (2, 2), (1, 2)):
        snapshot = rewrite.replace_rows(
            snapshot, ITEM.keys, removed=items(spark, ROWS[row_index])
        )
        remaining_rows.remove(ROWS[row_index])
        assert to_multiset(snapshot.table.read()) == to_multiset(remaining_rows)
        assert count_shared_files(initial_snapshot, snapshot) == unchanged_file_count

    unreferenced_paths = [Path(path) for path in snapshot.table.leftovers()]
    files_on_disk = Path(snapshot.table.path).rglob("*.parquet")
    assert {
        file
        for file in files_on_disk
        if not any(map(file.is_relative_to, unreferenced_paths))
    } == set(get_data_file_stats(snapshot))


def test_merge_rewrites_one_file_for_update_and_none_for_insert(
    spark, lake, no_file_is_small
):
    before = write_two_rows_per_file(spark, lake.silver(ITEM))
    inserted_row = (9, "new", day(2), 10)
    updated_row = (0, "moved", day(2), None)
    assert (
        count_shared_files(
            before,
            silver.load_incremental(lake, ITEM, items(spark, *ROWS, inserted_row)),
        )
        == 4
    )
    merged = silver.load_incremental(
        lake, ITEM, items(spark, *ROWS, inserted_row, updated_row)
    )
    assert count_shared_files(before, merged) == 3
    assert to_multiset(merged.read()) == to_multiset(
        [updated_row, *ROWS[1:], inserted_row]
    )


def test_small_files_are_compacted_on_rewrite(spark, lake):
    snapshot = initial_snapshot = write_two_rows_per_file(spark, lake.silver(ITEM))
    added_rows = [(n, "added", day(2), 10) for n in range(20, 23)]
    for row in added_rows:
        snapshot = rewrite.replace_rows(
            snapshot, ITEM.keys, removed=items(spark, row), added=items(spark, row)
        )
        assert len(get_data_file_stats(snapshot.in_partitions(["10"]))) == 1
    assert count_shared_files(initial_snapshot, snapshot) == 1
    assert to_multiset(snapshot.read()) == to_multiset(ROWS + added_rows)


def test_corrupt_file_fails_rewrite_even_with_ignore_corrupt_files_enabled(spark, lake):
    before = write_two_rows_per_file(spark, lake.silver(ITEM))
    # Deliberately corrupt one file: its rows must not be silently dropped from the table.
    min(get_data_file_stats(before)).write_bytes(b"not parquet")
    with settings(spark, {"spark.sql.files.ignoreCorruptFiles": "true"}), pytest.raises(
        Exception, match="READ_FILE"
    ):
        rewrite.replace_rows(before, ITEM.keys, removed=items(spark, ROWS[-1]))
    assert before.table.current() == before


def test_directory_is_fully_rewritten_once_skipped_files_exceed_limit(
    spark, lake, no_file_is_small, monkeypatch
):
    monkeypatch.setattr(rewrite, "MAX_SKIPPED_FILES", 2)
    rows = [(n, "a", day(1), 10) for n in range(40)]
    table = lake.silver(ITEM)
    snapshot = initial_snapshot = table.at(0).publish(
        add=table.stage(items(spark, *rows).coalesce(1), rows_per_file=1)
    )
    for row_index, unchanged_file_count in enumerate((39, 38, 0)):
        snapshot = rewrite.replace_rows(
            snapshot, ITEM.keys, removed=items(spark, rows[row_index])
        )
        assert (
            len(snapshot.entries),
            count_shared_files(initial_snapshot, snapshot),
        ) == (1, unchanged_file_count)
        assert to_multiset(snapshot.read()) == to_multiset(rows[row_index + 1 :])
