import shutil
from dataclasses import replace
from datetime import date
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tarn import Lake
from tarn.errors import ConcurrentWriteError, LakeError, MissingTableError, SchemaError
from tarn.storage.paths import Location
from tarn.storage.scratch import Scratch, get_checkpoint_dir
from tests.support import ITEM, to_multiset, day, items

ROWS = [(1, "a", day(1), 10), (2, "b", day(1), 20), (3, None, None, None)]


def test_read_returns_declared_column_order_and_types(spark, lake):
    spec = replace(ITEM, partition="id")
    snapshot = lake.bronze(spec).replace(items(spark, *ROWS).select(ITEM.columns[::-1]))
    assert snapshot.read().dtypes == items(spark).dtypes
    assert to_multiset(snapshot.read()) == to_multiset(ROWS)
    assert sorted(Path(path).name for path in snapshot.paths()) == [
        "id=1",
        "id=2",
        "id=3",
    ]


def test_partition_filter_prunes_partitions(spark, lake):
    snapshot = lake.bronze(ITEM).replace(items(spark, *ROWS))
    df = snapshot.read()
    for path in snapshot.in_partitions(["20"]).paths():
        for file in Path(path).glob("*.parquet"):
            # Corrupted on purpose: the read below must not open it.
            file.write_bytes(b"not parquet")
    assert to_multiset(df.filter("part = 10")) == to_multiset(ROWS[:1])


def test_staged_rows_are_invisible_and_old_snapshots_stay_readable(spark, lake):
    table = lake.silver(ITEM)
    first_snapshot = table.replace(items(spark, *ROWS))
    staged = table.stage(first_snapshot.read().filter("id = 1"))
    assert to_multiset(table.read()) == to_multiset(ROWS)
    first_snapshot.publish(add=staged, drop=first_snapshot)
    assert to_multiset(table.read()) == to_multiset(ROWS[:1])
    assert to_multiset(first_snapshot.read()) == to_multiset(ROWS)


def test_failed_write_leaves_table_unchanged(spark, lake):
    table = lake.silver(ITEM)
    table.replace(items(spark, *ROWS))
    failing_df = table.read().withColumn(
        "note", F.when(F.col("id") == 2, F.raise_error("disk full")).otherwise("x")
    )
    with pytest.raises(Exception, match="disk full"):
        table.replace(failing_df)
    assert to_multiset(table.read()) == to_multiset(ROWS)


def test_second_concurrent_writer_fails(lake):
    base_snapshot = lake.silver(ITEM).at(0)
    base_snapshot.publish(marks={"winner": 1})
    with pytest.raises(ConcurrentWriteError):
        base_snapshot.publish(marks={"winner": 2})
    assert lake.silver(ITEM).current().marks == {"winner": 1}


def test_current_returns_latest_snapshot_with_inherited_markers(lake):
    table = lake.silver(ITEM)
    assert table.at(0).publish(marks={"seen": 5}).own_mark("seen") == 5
    for version in range(2, 20):
        table.current().publish()
        assert table.current().version == version
    snapshot = table.current()
    assert (snapshot.marks, snapshot.marked_at, snapshot.own_mark("seen")) == (
        {"seen": 5},
        {"seen": 1},
        None,
    )


def test_missing_table_raises_but_empty_table_is_readable(spark, lake):
    with pytest.raises(MissingTableError, match="run its full load first"):
        lake.bronze(ITEM).read()
    lake.bronze(ITEM).replace(items(spark))
    assert lake.bronze(ITEM).read().dtypes == items(spark).dtypes
    assert lake.bronze(ITEM).read().isEmpty()


def test_stage_rejects_missing_columns_and_type_mismatches(spark, lake):
    with pytest.raises(SchemaError, match="lack the column note"):
        lake.bronze(ITEM).stage(items(spark).drop("note"))
    with pytest.raises(SchemaError, match="id is string"):
        lake.bronze(ITEM).stage(items(spark).withColumn("id", F.lit("1")))


def test_leftovers_lists_exactly_the_unreferenced_directories(spark, lake):
    table = lake.silver(ITEM)
    first_snapshot = table.replace(items(spark, *ROWS))
    table.stage(items(spark, *ROWS))
    latest_snapshot = first_snapshot.publish(drop=first_snapshot.in_partitions(["20"]))
    for orphan_dir in table.leftovers():
        shutil.rmtree(orphan_dir)
    assert to_multiset(table.read()) == to_multiset([ROWS[0], ROWS[2]])
    assert {str(file.parent) for file in Path(table.path).rglob("*.parquet")} == set(
        latest_snapshot.paths()
    )


def test_layer_paths_can_be_outside_lake_root(spark, tmp_path):
    lake = Lake(
        spark, str(tmp_path / "root"), {"silver": f"file://{tmp_path}/elsewhere"}
    )
    lake.bronze(ITEM).at(0).publish()
    assert to_multiset(
        lake.silver(ITEM).replace(items(spark, *ROWS)).read()
    ) == to_multiset(ROWS)
    expected = [f"{tmp_path}/root/bronze/item", f"file://{tmp_path}/elsewhere/item"]
    assert [table.path for table in lake.all_tables()] == expected


def test_scratch_dir_uses_checkpoint_dir_and_removes_only_its_own_files(spark):
    with Scratch(spark) as outer_scratch:
        materialized_df = outer_scratch.keep(items(spark, *ROWS))
        with Scratch(spark) as inner_scratch:
            file = inner_scratch.keep(items(spark, *ROWS)).inputFiles()[0]
        assert str(get_checkpoint_dir(spark)).removeprefix("file:") in file
        assert not Path(file.removeprefix("file://")).exists()
        assert to_multiset(materialized_df) == to_multiset(ROWS)


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(LakeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)


def test_directory_listing_preserves_special_characters(spark, tmp_path):
    names = sorted(["a,b", "a b", "part=%2F", "東京", "{x}", "two\nlines"])
    for name in names:
        (tmp_path / name).mkdir()
    location = Location(spark, str(tmp_path))
    assert (
        location.names(),
        (location / "a,b").names(),
        (location / "absent").names(),
    ) == (names, [], [])
