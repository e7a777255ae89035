from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest

from tarn.errors import LakeError, MissingTableError, SchemaError
from tarn.plans.replay import backfill, simulate_incremental_inserts
from tarn.plans.runs import LoadRun, cold_start, full_reload, incremental_run
from tarn.sources.change_log import change_log_schema
from tarn.sources.frames import FrameSource
from tests.support import ITEM, to_multiset, day, make_df, items, make_source

OLD = (1, "old", day(1), 10)
NEW = (1, "new", day(2), 20)
NO_KEY = (None, "no key", day(1), 10)
OTHER_SPEC = replace(ITEM, name="other")


def test_cold_start_has_twelve_loads_in_order():
    assert [(load.name, load.max_rows) for load in cold_start()] == [
        ("bronze-full-customer", None),
        ("bronze-incremental-customer", None),
        ("bronze-full-customeraddress", 10),
        ("bronze-incremental-customeraddress", None),
        ("bronze-full-address", 10),
        ("bronze-incremental-address", None),
        ("silver-full-customer", None),
        ("silver-incremental-customer", None),
        ("silver-full-customeraddress", None),
        ("silver-incremental-customeraddress", None),
        ("silver-full-address", None),
        ("silver-incremental-address", None),
    ]


def test_full_reload_runs_loads_in_order_and_propagates_deletes(spark, lake, caplog):
    lake.bronze(ITEM).replace(items(spark, (9, "deleted", day(1), 90)))
    lake.silver(ITEM).replace(items(spark, (9, "deleted", day(1), 90)))
    source = FrameSource({"item": items(spark, OLD, NEW), "other": items(spark)})
    loads = full_reload([ITEM, OTHER_SPEC])
    with caplog.at_level("INFO", "tarn"):
        LoadRun(lake, source, loads).execute()
    assert caplog.messages == [f"starting {load.name}" for load in loads]
    assert to_multiset(lake.bronze(ITEM).read()) == to_multiset([OLD, NEW])
    assert to_multiset(lake.silver(ITEM).read()) == to_multiset([NEW])


def test_run_with_missing_table_fails_before_any_write(spark, lake):
    before = lake.bronze(ITEM).replace(items(spark, OLD))
    with pytest.raises(MissingTableError, match="silver/item"):
        LoadRun(lake, make_source(spark, NEW), incremental_run([ITEM])).execute()
    assert lake.bronze(ITEM).current() == before


def test_run_with_missing_column_in_last_source_fails_before_any_write(spark, lake):
    source = FrameSource(
        {"item": items(spark, OLD), "other": items(spark, OLD).drop("note")}
    )
    with pytest.raises(SchemaError, match="note"):
        LoadRun(lake, source, full_reload([ITEM, OTHER_SPEC])).execute()
    assert not Path(lake.root).exists()


def test_backfill_reads_source_as_of_each_timestamp_and_is_idempotent(spark, lake):
    lake.bronze(ITEM).replace(items(spark, OLD))
    changes = [
        (1, day(10), "item", "update", 1, "overwritten", day(10), 10),
        (2, day(11), "item", "update", *NEW),
        (3, day(20), "item", "insert", 2, "on the dot", day(20), 10),
        (4, day(21), "item", "delete", 1, None, None, None),
    ]
    change_log_df = make_df(spark, change_log_schema([ITEM]), changes)
    times = [datetime(2024, 2, 1), day(20)]
    expected = [
        (day(20), *NEW),
        (times[0], 2, "on the dot", day(20), 10),
        *[(time, *NO_KEY) for time in times],
    ]
    for _ in range(2):
        assert to_multiset(
            backfill(lake, ITEM, make_source(spark, OLD, NO_KEY), change_log_df, times)
        ) == to_multiset(expected)
    assert lake.bronze(ITEM).read().count() == 1 + len(expected)


def test_simulation_rejects_non_empty_lake(spark, lake):
    lake.silver(ITEM).at(0).publish()
    with pytest.raises(LakeError, match="empty folder"):
        simulate_incremental_inserts(
            lake,
            make_source(spark, OLD),
            make_df(spark, change_log_schema([ITEM]), []),
            [ITEM],
        )


def test_completed_runs_are_idempotent_without_accumulating_markers(spark, lake):
    runs = [
        LoadRun(
            lake, make_source(spark, OLD), full_reload([ITEM])[:1], run_id=f"day {i}"
        )
        for i in range(3)
    ]
    published = [run.execute() for run in runs]
    assert [run.execute() for run in runs] == published
    assert lake.bronze(ITEM).current().marks == {"full run": "day 2"}
