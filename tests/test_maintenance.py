import shutil
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from tarn.errors import LakeError
from tarn.operators.versions import get_latest_rows
from tarn.plans import compaction, maintenance
from tarn.plans.bronze import load_incremental
from tests.support import ITEM, to_multiset, day, get_data_file_stats, items, rows_read


def append(table, df):
    return table.current(missing_ok=True).publish(add=table.stage(df))


def test_compaction_skips_already_compacted_partitions(spark, lake):
    unchanged_row = (1, "a", day(1), 10)
    duplicated_row = (2, "b", day(1), 20)
    lake.bronze(ITEM).replace(items(spark, unchanged_row, duplicated_row))
    first = compaction.compact(lake, ITEM)
    append(first.table, items(spark, duplicated_row))
    second = compaction.compact(lake, ITEM)
    assert to_multiset(second.read()) == to_multiset([unchanged_row, duplicated_row])
    assert get_data_file_stats(second.in_partitions(["10"])) == get_data_file_stats(
        first.in_partitions(["10"])
    )


def test_compaction_respects_max_file_size(spark, lake):
    df = spark.range(6000).selectExpr(
        "int(id) AS id",
        "sha2(string(id), 256) AS note",
        "timestamp_ntz'2024-01-01' AS modified",
        "int(id > 9) AS part",
    )
    lake.bronze(ITEM).replace(df)
    compacted = compaction.compact(lake, ITEM, max_file_bytes=100_000)
    file_sizes = [size for size, _ in get_data_file_stats(compacted).values()]
    assert (
        max(file_sizes) <= 100_000 and len(file_sizes) <= 2 + sum(file_sizes) / 70_000
    )
    assert to_multiset(compacted.read()) == to_multiset(df)


def test_duplicate_appends_do_not_increase_compacted_file_count(spark, lake):
    df = spark.range(2000).selectExpr(
        "int(id)", "sha2(string(id), 256)", "timestamp_ntz'2024-01-01'", "1"
    )
    for _ in range(12):
        append(lake.bronze(ITEM), df.toDF(*ITEM.columns).coalesce(1))
    assert (
        len(get_data_file_stats(compaction.compact(lake, ITEM, max_file_bytes=256_000)))
        == 1
    )


def test_compaction_fails_if_max_file_size_is_too_small(spark, lake):
    before = lake.bronze(ITEM).replace(
        items(spark, (1, "a", day(1), 10), (2, "b", day(1), 10))
    )
    with pytest.raises(LakeError, match="do not fit"):
        compaction.compact(lake, ITEM, max_file_bytes=100)
    assert before.table.current() == before


@pytest.mark.parametrize(
    ("max_file_bytes", "scans"), [(compaction.DEFAULT_FILE_BYTES, 1), (200_000, 2)]
)
def test_compaction_scans_partition_twice_only_if_it_needs_multiple_files(
    spark, lake, max_file_bytes, scans
):
    df = spark.range(6000).selectExpr(
        "int(id)", "sha2(string(id), 256)", "timestamp_ntz'2024-01-01'", "1"
    )
    lake.bronze(ITEM).replace(df.toDF(*ITEM.columns))
    with rows_read(spark) as read_counts:
        compacted = compaction.compact(lake, ITEM, max_file_bytes)
    assert sum(read_counts) // 6000 == scans
    assert to_multiset(compacted.read()) == to_multiset(df)


def test_compaction_sizes_files_for_special_partition_values(spark, lake):
    spec = replace(ITEM, partition="note")
    partition_values = [None, "", "~", "007", "a/b=c", "50% + x", "Ünï", "ünï"]
    rows = [
        (hash((n, 1)) % 2**31, value, None, n)
        for value in partition_values
        for n in range(1500)
    ] + [(None, "few", None, 1)]
    lake.bronze(spec).replace(items(spark, *rows, *rows[::3]))
    compacted = compaction.compact(lake, spec, max_file_bytes=10_000)
    assert to_multiset(compacted.read()) == to_multiset(rows)
    assert max(size for size, _ in get_data_file_stats(compacted).values()) <= 10_000
    assert (
        len(get_data_file_stats(compacted)) > 2 * len(partition_values)
        and len(get_data_file_stats(compacted.in_partitions(["few"]))) == 1
    )


def test_empty_history_can_be_archived_and_compacted(spark, lake):
    lake.bronze(ITEM).replace(items(spark))
    for snapshot in maintenance.archive_superseded(lake, ITEM, day(5)):
        assert snapshot.is_empty and compaction.compact_table(snapshot.table).is_empty


def test_archiving_does_not_rescan_bronze_for_expired_rows(spark, lake):
    expired_rows = [
        (0, "old", day(1), 20),
        (0, "old", day(1), 20),
        (0, None, day(1), None),
        (2999, "old", day(1), 30),
    ]
    retained_rows = [(n, "new", day(2), 10) for n in range(3000)] + [
        (None, "no key", day(1), 20),
        (0, "undated", None, None),
    ]
    lake.bronze(ITEM).replace(items(spark, *expired_rows, *retained_rows))
    with rows_read(spark) as read_counts:
        bronze, archive = maintenance.archive_superseded(lake, ITEM, day(5))
    assert sum(read_counts) // 3000 == 2
    assert (to_multiset(bronze.read()), to_multiset(archive.read())) == (
        to_multiset(retained_rows),
        to_multiset(expired_rows),
    )


def test_repair_appends_missing_versions_once_and_skips_archived_versions(spark, lake):
    old_row = (1, "old", day(1), 10)
    missing_version_row = (1, "new", day(2), 20)
    missing_key_row = (2, "b", day(1), None)
    archived_row = (3, "archived", day(1), 10)
    current_row = (3, "current", day(2), 10)
    lake.bronze(ITEM).replace(items(spark, old_row, current_row))
    lake.archive(ITEM).replace(items(spark, archived_row))
    lake.silver(ITEM).replace(
        items(
            spark,
            missing_version_row,
            missing_version_row,
            missing_key_row,
            archived_row,
        )
    )
    for expected in ([missing_version_row, missing_key_row], []):
        assert to_multiset(
            maintenance.repair_history(lake, ITEM).added().read()
        ) == to_multiset(expected)
    assert to_multiset(get_latest_rows(lake.bronze(ITEM).read(), ITEM)) == to_multiset(
        [missing_version_row, missing_key_row, current_row]
    )
