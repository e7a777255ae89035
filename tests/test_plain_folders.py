"""Test that external readers can read a Bronze table as a plain Parquet directory."""

from pathlib import Path
from unittest import mock

import duckdb
import pytest

from tarn.errors import LakeError, SchemaError
from tarn.plans import bronze, compaction, silver
from tarn.sources.files import read_parquet
from tarn.storage.paths import Location
from tests.support import (
    ITEM,
    SimulatedFailure,
    to_multiset,
    day,
    get_data_file_stats,
    items,
    make_source,
)

EXTERNAL_ROWS = [(1, "a", day(1), 10), (2, "b", day(1), 20), (3, "c", day(1), None)]
MANAGED_ROWS = [(1, "d", day(2), 10), (4, "e", day(2), 30), (5, "f", day(2), None)]


@pytest.fixture
def table(spark, lake):
    """Return a Bronze table whose directory was written by an external tool."""
    items(spark, *EXTERNAL_ROWS).write.partitionBy("part").parquet(
        lake.bronze(ITEM).path
    )
    return lake.bronze(ITEM)


def read_as_plain_parquet(table):
    return to_multiset(read_parquet(table.spark, table.path, ITEM.schema))


def test_external_directory_is_loaded_in_place_and_reflects_current_snapshot(
    spark, lake, table
):
    external_files = get_data_file_stats(table.current())
    appended = bronze.load_incremental(
        lake, ITEM, make_source(spark, *MANAGED_ROWS, EXTERNAL_ROWS[0])
    )
    assert (
        read_as_plain_parquet(table)
        == to_multiset(table.read())
        == to_multiset(EXTERNAL_ROWS + MANAGED_ROWS)
    )
    assert external_files.items() < get_data_file_stats(appended).items()
    assert (
        to_multiset(appended.previous().read()),
        to_multiset(appended.added().read()),
    ) == (to_multiset(EXTERNAL_ROWS), to_multiset(MANAGED_ROWS))

    bronze.load_full(lake, ITEM, make_source(spark, *MANAGED_ROWS[:2], MANAGED_ROWS[0]))
    compaction.compact(lake, ITEM)
    assert read_as_plain_parquet(table) == to_multiset(MANAGED_ROWS[:2])
    assert duckdb.sql(
        f"SELECT count(*) FROM '{table.path}/*/*.parquet'"
    ).fetchall() == [(2,)]
    assert sorted(path.name for path in Path(table.path).glob("part=*")) == [
        "part=10",
        "part=30",
    ]
    assert to_multiset(appended.read()) == to_multiset(EXTERNAL_ROWS + MANAGED_ROWS)


@pytest.mark.parametrize("partition", [[], ["part"], ["note"]])
def test_full_load_replaces_any_partition_layout_without_deleting_files(
    spark, lake, partition
):
    table_dir = Path(lake.bronze(ITEM).path)
    items(spark, *EXTERNAL_ROWS).write.parquet(str(table_dir), partitionBy=partition)
    external_files = to_multiset((file.name,) for file in table_dir.rglob("*.parquet"))
    assert read_as_plain_parquet(
        bronze.load_full(lake, ITEM, make_source(spark, *MANAGED_ROWS)).table
    ) == to_multiset(MANAGED_ROWS)
    assert external_files < to_multiset(
        (file.name,) for file in table_dir.rglob("*.parquet")
    )


@pytest.mark.parametrize(
    ("load", "expected"),
    [
        (bronze.load_incremental, EXTERNAL_ROWS + MANAGED_ROWS),
        (bronze.load_full, MANAGED_ROWS),
    ],
)
def test_next_job_recovers_from_failure_during_file_moves(
    spark, lake, table, load, expected
):
    original_move = Location.move_to
    allowed_moves = iter(range(3))

    def failing_move(source, target):
        if next(allowed_moves, None) is None:
            raise SimulatedFailure
        original_move(source, target)

    with mock.patch.object(Location, "move_to", failing_move), pytest.raises(
        SimulatedFailure
    ):
        load(lake, ITEM, make_source(spark, *MANAGED_ROWS))
    assert (
        bronze.load_incremental(lake, ITEM, make_source(spark, *MANAGED_ROWS))
        .added()
        .is_empty
    )
    assert read_as_plain_parquet(table) == to_multiset(expected)


def test_append_rejects_directory_with_incompatible_schema(spark, lake):
    items(spark, *EXTERNAL_ROWS).drop("note").write.partitionBy("part").parquet(
        lake.bronze(ITEM).path
    )
    with pytest.raises(SchemaError, match="lack the column note"):
        bronze.load_incremental(lake, ITEM, make_source(spark, *MANAGED_ROWS))


def test_silver_load_rejects_directory_with_unmanaged_files(spark, lake):
    items(spark, *EXTERNAL_ROWS).write.parquet(lake.silver(ITEM).path)
    with pytest.raises(LakeError, match="restore"):
        silver.load_full(lake, ITEM, items(spark, *MANAGED_ROWS))
