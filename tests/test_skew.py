"""Data skew tests: when one hot key holds half of all rows, no single task may receive most of them.

Adaptive query execution (AQE) thresholds are scaled down to the test data size, and broadcast joins are
disabled, as they would be for large tables.
"""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tarn.functions.time import wall_clock
from tarn.operators.merge import plan_merge
from tarn.operators.timeline import Timeline
from tarn.operators.validation import count_duplicates, split_by_outcome
from tarn.operators.versions import (
    find_duplicate_keys,
    get_latest_rows,
    find_missing_versions,
    get_rows_as_of,
    find_superseded_rows,
)
from tarn.reports.history import field_changes, validity_intervals
from tarn.reports.loads import pending_versions
from tarn.sources.files import read_parquet
from tarn.storage.scratch import Scratch
from tests.support import ITEM, day, get_data_file_stats, settings

NUM_ROWS = 200_000
SCALED_DOWN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture(autouse=True)
def scaled_down(spark):
    with settings(spark, SCALED_DOWN_SETTINGS):
        yield


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Return Parquet tables where key 0 and partition 0 hold half the rows, plus `even`, with unique keys and later versions.

    The hot key's rows are microseconds apart in `busy`, share one version in `tied`, and are exact duplicates in `copied`.
    """
    row_id = F.col("id")
    is_hot = F.col("id") % 2 == 0
    start = wall_clock(day(1))
    skewed_df = spark.range(0, NUM_ROWS, 1, 16).select(
        F.when(is_hot, 0).otherwise(row_id).cast("int").alias("id"),
        F.md5(row_id.cast("string")).alias("note"),
        (start + F.expr("INTERVAL 1 MICROSECOND") * row_id).alias("modified"),
        F.when(is_hot, 0).otherwise(row_id % 13).cast("int").alias("part"),
    )
    dfs = {
        "busy": skewed_df,
        "tied": skewed_df.withColumn("modified", start),
        "copied": skewed_df.withColumns({"modified": start, "note": F.lit("")}),
        "even": spark.range(NUM_ROWS)
        .select(row_id.cast("int"), F.lit(""), wall_clock(day(2)), F.lit(0))
        .toDF(*ITEM.columns),
    }
    data_dir = tmp_path_factory.mktemp("skewed")
    for name, df in dfs.items():
        df.write.parquet(str(data_dir / name))
    return SimpleNamespace(
        **{name: read_parquet(spark, str(data_dir / name), ITEM.schema) for name in dfs}
    )


def as_of_self_join(df):
    return Timeline(df, ["id"], "modified").as_of_join(
        df, df, F.struct("modified", "note"), "found"
    )


def merge_plan(target_df, history_df):
    return plan_merge(target_df, history_df, ITEM, Scratch(target_df.sparkSession))


def latest_by_contested_keys(history_df):
    return get_latest_rows(
        history_df,
        ITEM,
        Scratch(history_df.sparkSession).keep(find_duplicate_keys(history_df, ITEM)),
    )


OPERATORS = {
    "missing versions": lambda t: find_missing_versions(t.tied, t.even, ITEM),
    "pending versions": lambda t: pending_versions(t.tied, t.even, ITEM),
    "latest rows": lambda t: get_latest_rows(t.tied, ITEM),
    "latest rows by contested keys": lambda t: latest_by_contested_keys(t.tied),
    "rows as of": lambda t: get_rows_as_of(t.tied, ITEM, [day(2)]),
    "superseded rows": lambda t: find_superseded_rows(t.busy, ITEM, day(2)),
    "updates": lambda t: merge_plan(t.busy, t.even).apply(t.busy),
    "changed rows": lambda t: merge_plan(t.busy, t.even)
    .changed_rows(t.busy)
    .filter("change_type = 'update_before'"),
    "refusals": lambda t: merge_plan(t.even, t.tied).refused,
    "ties": lambda t: split_by_outcome(count_duplicates(t.tied, ITEM), ITEM, {})[1],
    "copies": lambda t: split_by_outcome(count_duplicates(t.copied, ITEM), ITEM, {})[1],
    "field changes": lambda t: field_changes(t.busy, ITEM, ["note"]),
    "validity intervals": lambda t: validity_intervals(t.busy, ITEM, ["note"]),
    "as-of join": lambda t: as_of_self_join(t.busy),
    "as-of join at one instant": lambda t: as_of_self_join(t.tied),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_hot_key_is_distributed_across_tasks(tables, name):
    result_df = OPERATORS[name](tables)
    # Hash every column so that column pruning cannot remove any from the plan.
    task_stats_df = result_df.groupBy(F.spark_partition_id()).agg(
        F.count_if(F.col("id") == 0), F.max(F.hash(*result_df.columns))
    )
    hot_key_counts = [row[1] for row in task_stats_df.collect()]
    assert sum(hot_key_counts) in (NUM_ROWS // 2 - 1, NUM_ROWS // 2)
    assert max(hot_key_counts) < sum(hot_key_counts) / 3


def test_large_partition_is_written_by_multiple_tasks(tables, lake):
    snapshot = lake.bronze(ITEM).replace(tables.tied)
    assert len(get_data_file_stats(snapshot.in_partitions(["0"]))) >= 8
