"""Shared test helpers."""

import uuid
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from io import StringIO
from pathlib import Path

import duckdb
from pyspark.sql.types import IntegerType, StringType, StructType, TimestampNTZType

from tarn import TableSpec
from tarn.sources.frames import FrameSource
from tests.made_up import arrow_table

ITEM = TableSpec(
    name="item",
    schema=StructType()
    .add("id", IntegerType())
    .add("note", StringType())
    .add("modified", TimestampNTZType())
    .add("part", IntegerType()),
    keys=("id",),
    version="modified",
    partition="part",
)
ITEM_DESCRIPTION = {
    "name": "item",
    "schema": "id int, note string, modified timestamp_ntz, part int",
    "keys": ["id"],
    "version": "modified",
    "partition": "part",
}


class EmbeddedDatabase:
    """In-memory Derby database that runs inside the Spark JVM and needs no server or port."""

    def __init__(self, spark):
        self.jvm = spark.sparkContext._jvm
        self.jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        self.url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"

    def execute(self, *statements):
        connection = self.jvm.java.sql.DriverManager.getConnection(self.url)
        for statement in statements:
            connection.createStatement().execute(statement)
        connection.close()


class SimulatedFailure(Exception):
    """Raised to simulate a job failing mid-run."""


def day(day_of_month):
    return datetime(2024, 1, day_of_month)


def make_df(spark, schema, rows):
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        arrow_table(schema, [dict(zip(schema.fieldNames(), row)) for row in rows]),
        schema,
    )


def items(spark, *rows):
    return make_df(spark, ITEM.schema, rows)


def make_source(spark, *rows):
    return FrameSource({ITEM.name: items(spark, *rows)})


def to_multiset(rows):
    """Convert a DataFrame, Arrow table or tuples to a multiset, so comparisons ignore order but count duplicates."""
    if hasattr(rows, "toArrow"):
        rows = rows.toArrow()
    if hasattr(rows, "to_pylist"):
        rows = zip(*[column.to_pylist() for column in rows.columns])
    return Counter(map(tuple, rows))


def get_data_file_stats(snapshot):
    """Return the size and modification time of each data file in a snapshot."""
    paths = [Path(path) for path in snapshot.paths()]
    files = [
        file
        for path in paths
        for file in (path.glob("*.parquet") if path.is_dir() else [path])
    ]
    return {file: (file.stat().st_size, file.stat().st_mtime_ns) for file in files}


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


@contextmanager
def rows_read(spark):
    """Yield a list that is filled on exit with the input record count of each stage run in this context."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # In long sessions the status store evicts skipped stages first, so some may be missing.
    stage_ids = filter(tracker.getStageInfo, stage_ids)
    counts.extend(
        jvm_sc.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


def connect_duckdb(data_dir):
    """Return a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def assert_equals_sql(result_df, sql, data_dir):
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    actual = result_df.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert to_multiset(actual) == to_multiset(expected)


@contextmanager
def settings(spark, values):
    previous = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)
