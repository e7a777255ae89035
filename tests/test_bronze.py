import pytest
from pyspark.sql import functions as F

from tarn.errors import MissingTableError, SchemaError
from tarn.plans import bronze
from tarn.plans.bronze import MatchMode
from tarn.sources.frames import FrameSource
from tests.support import (
    ITEM,
    to_multiset,
    day,
    get_data_file_stats,
    items,
    make_source,
)

STORED_ROW = (1, "a", day(5), 10)
NULL_KEY_ROW = (None, "no key", day(1), None)
NULL_DATE_ROW = (3, "no date", None, 10)
SILENT_EDIT_ROW = (1, "edited", day(5), 20)
OLDER_ROW = (1, "older", day(2), 10)
NEWER_ROW = (2, "new", day(9), 30)
SOURCE_ROWS = [
    STORED_ROW,
    NULL_KEY_ROW,
    NULL_DATE_ROW,
    SILENT_EDIT_ROW,
    OLDER_ROW,
    NEWER_ROW,
    NEWER_ROW,
]


@pytest.fixture
def start(spark, lake):
    return bronze.load_full(
        lake, ITEM, make_source(spark, STORED_ROW, NULL_KEY_ROW, NULL_DATE_ROW)
    )


def test_full_load_overwrites_existing_rows(spark, lake, start):
    bronze.load_full(lake, ITEM, make_source(spark, NEWER_ROW, NEWER_ROW))
    assert to_multiset(lake.bronze(ITEM).read()) == to_multiset([NEWER_ROW, NEWER_ROW])


def test_max_rows_loads_first_rows_in_ascending_order_with_nulls_last(spark, lake):
    snapshot = bronze.load_full(
        lake,
        ITEM,
        make_source(spark, NULL_KEY_ROW, NEWER_ROW, STORED_ROW, NULL_DATE_ROW),
        max_rows=2,
    )
    assert to_multiset(snapshot.read()) == to_multiset([STORED_ROW, NEWER_ROW])


@pytest.mark.parametrize(
    ("match", "first", "second"),
    [
        (
            MatchMode.VERSION,
            [NULL_KEY_ROW, NULL_DATE_ROW, OLDER_ROW, NEWER_ROW, NEWER_ROW],
            [NULL_KEY_ROW, NULL_DATE_ROW],
        ),
        (MatchMode.NULL_SAFE, [OLDER_ROW, NEWER_ROW, NEWER_ROW], []),
        (MatchMode.CONTENT, [SILENT_EDIT_ROW, OLDER_ROW, NEWER_ROW], []),
    ],
)
def test_incremental_load_and_rerun_append_expected_rows_per_match_mode(
    spark, lake, start, match, first, second
):
    initial_files = get_data_file_stats(start)
    for expected in (first, second):
        snapshot = bronze.load_incremental(
            lake, ITEM, make_source(spark, *SOURCE_ROWS), match
        )
        assert to_multiset(snapshot.added().read()) == to_multiset(expected)
    assert to_multiset(snapshot.read()) == to_multiset(
        [STORED_ROW, NULL_KEY_ROW, NULL_DATE_ROW, *first, *second]
    )
    assert initial_files.items() <= get_data_file_stats(snapshot).items()


@pytest.mark.parametrize("load", [bronze.load_incremental, bronze.load_after_watermark])
def test_incremental_loads_require_prior_full_load(spark, lake, load):
    with pytest.raises(MissingTableError, match="full load"):
        load(lake, ITEM, make_source(spark, STORED_ROW))


def test_saved_watermark_is_invalidated_by_another_load(spark, lake, start):
    bronze.load_after_watermark(lake, ITEM, make_source(spark, NEWER_ROW))
    bronze.load_full(lake, ITEM, make_source(spark, NULL_DATE_ROW))
    snapshot = bronze.load_after_watermark(
        lake, ITEM, make_source(spark, NULL_DATE_ROW, NULL_KEY_ROW, OLDER_ROW)
    )
    assert to_multiset(snapshot.added().read()) == to_multiset(
        [NULL_KEY_ROW, OLDER_ROW]
    )


def test_added_column_is_logged_and_preserved_by_later_loads(
    spark, lake, start, caplog
):
    drifted_source = FrameSource(
        {
            "item": items(spark, STORED_ROW, NEWER_ROW).select(
                F.lit("x").alias("colour"), *ITEM.columns[::-1]
            )
        }
    )
    assert bronze.load_incremental(
        lake, ITEM, drifted_source, keep_added_columns=True
    ).added_columns() == ["colour"]
    assert "new column colour" in caplog.text
    df = bronze.load_incremental(lake, ITEM, make_source(spark, OLDER_ROW)).read()
    assert df.columns == [*ITEM.columns, "colour"]
    assert to_multiset(df) == to_multiset(
        [
            (*NEWER_ROW, "x"),
            *[
                (*row, None)
                for row in (STORED_ROW, NULL_KEY_ROW, NULL_DATE_ROW, OLDER_ROW)
            ],
        ]
    )


def test_source_missing_declared_column_is_rejected_before_any_write(
    spark, lake, start
):
    with pytest.raises(SchemaError, match="note"):
        bronze.load_incremental(
            lake, ITEM, FrameSource({"item": items(spark, NEWER_ROW).drop("note")})
        )
    assert start.table.current() == start and start.table.leftovers() == []


def test_validated_load_quarantines_rows_with_first_failed_check(spark, lake):
    banned_row = (2, "banned", day(9), 30)
    source = make_source(
        spark,
        *SOURCE_ROWS,
        STORED_ROW,
        NULL_KEY_ROW,
        (None, "neither", None, 1),
        banned_row
    )
    accepted, quarantined = bronze.load_validated(
        lake, ITEM, source, {"banned": F.col("note") == "banned"}
    )
    assert to_multiset(accepted.read()) == to_multiset([OLDER_ROW, NEWER_ROW])
    assert to_multiset(quarantined.read().select("note", "outcome")) == {
        ("no key", "null_key"): 2,
        ("neither", "null_key"): 1,
        ("no date", "null_version"): 1,
        ("banned", "banned"): 1,
        ("a", "tied_version"): 2,
        ("edited", "tied_version"): 1,
        ("new", "repeat"): 1,
    }
