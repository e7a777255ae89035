from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from tarn.errors import SchemaError
from tarn.plans import bronze
from tarn.sources.change_log import change_log_schema
from tarn.sources.files import FileSource
from tarn.sources.frames import FrameSource
from tests.support import ITEM, EmbeddedDatabase, to_multiset, day, items, settings

ROWS = [(1, "a ", day(1), 10), (2, "", day(2), None), (None, None, None, 10)]


@pytest.fixture
def database(spark):
    return EmbeddedDatabase(spark)


def get_partition_sizes(df):
    return [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]


def test_file_source_resolves_columns_by_name_and_widens_types(spark, tmp_path):
    source_df = items(spark, *ROWS).selectExpr(
        "part", "'x' AS Extra", "modified", "note AS NOTE", "smallint(id) AS id"
    )
    source_df.write.partitionBy("part").parquet(str(tmp_path / "item"))
    source = FileSource(spark, f"{tmp_path}/{{table}}")
    assert source.read(ITEM).dtypes == items(spark).dtypes
    assert to_multiset(source.read(ITEM)) == to_multiset(ROWS)
    assert to_multiset(
        source.read(ITEM, keep_added=True).select("extra")
    ) == to_multiset([("x",)] * 3)


def test_timestamps_are_converted_to_ntz_in_session_time_zone(spark, tmp_path):
    items(spark, *ROWS).withColumn(
        "modified", F.col("modified").cast("timestamp")
    ).write.parquet(f"{tmp_path}/item")
    assert to_multiset(FileSource(spark, f"{tmp_path}/item").read(ITEM)) == to_multiset(
        ROWS
    )


@pytest.mark.parametrize(
    ("columns", "message"),
    [
        (["id", "modified", "part"], "lacks the declared column note"),
        (
            ["bigint(id) AS id", "note", "modified", "part"],
            "id:bigint, but id:int is declared",
        ),
    ],
)
def test_file_source_rejects_incompatible_schema(spark, tmp_path, columns, message):
    items(spark, *ROWS).selectExpr(columns).write.parquet(str(tmp_path / "item"))
    with pytest.raises(SchemaError, match=message):
        FileSource(spark, str(tmp_path / "item")).read(ITEM)


def test_invalid_cast_raises_instead_of_returning_null(spark):
    source = FrameSource(
        {"item": items(spark, *ROWS).withColumn("id", F.lit("twelve"))}
    )
    with settings(spark, {"spark.sql.ansi.enabled": "false"}), pytest.raises(
        Exception, match="does not fit id:int"
    ):
        source.read(ITEM).collect()


def test_change_log_schema_rejects_conflicting_column_types(spark):
    other_spec = replace(
        ITEM, name="other", schema=items(spark).withColumn("id", F.lit("text")).schema
    )
    with pytest.raises(SchemaError, match="other.id clashes"):
        change_log_schema([ITEM, other_spec])


def test_decimal_to_int_cast_raises_instead_of_truncating(spark):
    source = FrameSource(
        {"item": items(spark, *ROWS).withColumn("id", F.lit(Decimal("1.7")))}
    )
    with pytest.raises(Exception, match="does not fit id:int"):
        source.read(ITEM).collect()
