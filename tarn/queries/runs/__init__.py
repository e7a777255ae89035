"""End-to-end load runs across the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from tarn.functions.frames import prepend_labels, union_by_name
from tarn.plans import runs
from tarn.plans.replay import simulate_incremental_inserts
from tarn.plans.runs import LoadRun
from tarn.queries.exports import Exports, common_columns, union_table_reports
from tarn.reports.outcomes import compare_partitions, run_summary
from tarn.sources.files import FileSource
from tarn.spec import TableSpec
from tarn.storage.lake import LAYERS, Lake
from tarn.tables import CUSTOMER_ADDRESS, TABLES

# A table defined only by this spec; the library has no built-in support for it.
LINEITEM = TableSpec(
    name="lineitem",
    schema=StructType()
    .add("l_orderkey", LongType())
    .add("l_partkey", LongType())
    .add("l_suppkey", LongType())
    .add("l_linenumber", IntegerType())
    .add("l_quantity", DoubleType())
    .add("l_extendedprice", DoubleType())
    .add("l_discount", DoubleType())
    .add("l_tax", DoubleType())
    .add("l_returnflag", StringType())
    .add("l_linestatus", StringType())
    .add("l_shipdate", TimestampNTZType()),
    keys=("l_partkey", "l_suppkey"),
    version="l_shipdate",
    partition="l_returnflag",
)


def _read_all_layers(lake: Lake) -> DataFrame:
    return union_by_name(
        prepend_labels(
            lake.layer(layer, spec).read().select(common_columns(spec)),
            layer=layer,
            source_table=spec.name,
        )
        for spec in TABLES
        for layer in LAYERS
    )


def cold_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all twelve loads on an empty lake and return every stored row."""
    data = Exports(spark, data_dir)
    lake = data.trial_lake()
    LoadRun(lake, data.source, runs.cold_start()).execute()
    return _read_all_layers(lake)


def incremental_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three Bronze appends and the three Silver merges, then return every stored row."""
    data = Exports(spark, data_dir)
    lake = data.trial_lake(bronze=TABLES, silver=TABLES)
    LoadRun(lake, data.source, runs.incremental_run()).execute(
        tables_at_once=len(TABLES)
    )
    return _read_all_layers(lake)


def merge_new_rows_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Silver links after a full load, a Bronze append, and a merge of only the appended rows."""
    data = Exports(spark, data_dir)
    spec = CUSTOMER_ADDRESS
    lake = data.trial_lake(bronze=[spec])
    LoadRun(
        lake,
        data.source,
        [runs.TableLoad(spec, "silver", "full"), *runs.incremental_run([spec])],
        new_only=True,
    ).execute()
    return lake.silver(spec).read()


def full_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild both layers from the source and return each partition's row counts before and after."""
    data = Exports(spark, data_dir)
    lake = data.trial_lake(bronze=TABLES, silver=TABLES)
    loads = runs.full_reload()
    snapshots = LoadRun(lake, data.source, loads).execute(tables_at_once=len(TABLES))

    def compare_counts(load: runs.TableLoad) -> DataFrame:
        counts = compare_partitions(snapshots[load.name], load.spec)
        return counts.withColumnRenamed(load.spec.partition, "partition_value")

    return union_by_name(
        prepend_labels(
            compare_counts(load), layer=load.layer, source_table=load.spec.name
        )
        for load in loads
    )


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-table counts of what an incremental run read, appended, inserted, updated and rejected."""
    data = Exports(spark, data_dir)
    lake = data.trial_lake(bronze=TABLES, silver=TABLES)
    snapshots = LoadRun(lake, data.source, runs.incremental_run()).execute(
        tables_at_once=len(TABLES)
    )
    return union_table_reports(
        lambda spec: run_summary(data.read("src", spec), snapshots, spec)
    )


def change_set_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the logged inserts against the source of a freshly loaded lake and return the rows added to each layer."""
    data = Exports(spark, data_dir)
    added_rows = simulate_incremental_inserts(
        data.trial_lake(), data.source, data.change_log()
    )
    return union_by_name(
        prepend_labels(added_rows[spec.name], source_table=spec.name).select(
            "layer", "source_table", *common_columns(spec)
        )
        for spec in TABLES
    )


def load_described_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both full loads using only the `LINEITEM` spec and return the Silver table."""
    data = Exports(spark, data_dir)
    lake = data.trial_lake()
    LoadRun(
        lake, FileSource(spark, data.path("{table}")), runs.full_reload([LINEITEM])
    ).execute()
    return lake.silver(LINEITEM).read()
