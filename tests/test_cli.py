import json
import shlex

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tarn import ADDRESS, CUSTOMER_ADDRESS, TABLES
from tarn.cli import main
from tarn.queries import get_query_sql, streams
from tarn.queries.exports import Exports
from tests.support import (
    ITEM,
    ITEM_DESCRIPTION,
    EmbeddedDatabase,
    assert_equals_sql,
    to_multiset,
    day,
    connect_duckdb,
    items,
)

INITIAL_ROWS = [(1, "a", day(1), 10), (2, "b", day(1), 20)]
INCREMENTAL_ROWS = [(1, "c", day(2), 20), (3, "d", day(3), None)]


def tarn(command):
    assert main(shlex.split(command)) == 0


@pytest.fixture
def item(spark, lake, tmp_path):
    """Write a JSON table spec and two source extracts, and return the --lake and --table CLI options."""
    (tmp_path / "item.json").write_text(json.dumps(ITEM_DESCRIPTION))
    for name, rows in (("first", INITIAL_ROWS), ("later", INCREMENTAL_ROWS)):
        items(spark, *rows).coalesce(1).write.parquet(str(tmp_path / name))
    return f"--lake {lake.root} --table {tmp_path}/item.json"


@pytest.fixture(scope="module")
def loaded_lake(spark, awkward_tables):
    return Exports(spark, awkward_tables).trial_lake(bronze=TABLES, silver=TABLES)


def test_lifecycle_of_table_defined_by_json_spec(lake, item, tmp_path, capsys):
    tarn(f"bronze-full {item} --source {tmp_path}/first --max-rows 1")
    tarn(f"load {item} --source {tmp_path}/first --layer bronze --mode incremental")
    tarn(f"silver-full {item}")
    assert to_multiset(lake.silver(ITEM).read()) == to_multiset(INITIAL_ROWS)

    tarn(f"bronze-incremental {item} --source {tmp_path}/later --match null-safe")
    tarn(
        f"silver-incremental {item} --source {tmp_path}/later --delete-missing --area conflicts={tmp_path}/apart"
    )
    assert to_multiset(lake.silver(ITEM).read()) == to_multiset(INCREMENTAL_ROWS)
    assert (tmp_path / "apart" / "item").is_dir()
    assert capsys.readouterr().out.splitlines() == [
        "appended 2 rows",
        "1 inserted rows, 1 matched rows, 1 altered keys, 1 deleted rows, 0 conflict keys, 0 refused rows",
    ]

    tarn(f"archive {item} --cutoff 2024-01-02")
    tarn(f"compact {item} --max-file-mb 1")
    tarn(f"show {item}")
    assert f"{lake.root}/archive/item: version 1, 1 rows" in capsys.readouterr().out
    tarn(f"leftovers --lake {lake.root}")
    assert (
        capsys.readouterr().out.splitlines()
        == lake.bronze(ITEM).leftovers() + lake.silver(ITEM).leftovers()
    )


def test_history_restored_from_stale_backup_is_repaired_from_silver(
    lake, item, tmp_path, capsys
):
    tarn(f"restore {item} --layer bronze {tmp_path}/first")
    tarn(f"restore {item} --layer silver {tmp_path}/later")
    tarn(f"repair {item}")
    assert capsys.readouterr().out == "appended 2 rows\n"
    tarn(f"export {item} --layer bronze {tmp_path}/backup")
    assert to_multiset(pq.read_table(tmp_path / "backup")) == to_multiset(
        INITIAL_ROWS + INCREMENTAL_ROWS
    )


def test_external_partitioned_directory_can_be_restored_and_loaded_incrementally(
    spark, lake, item, tmp_path
):
    external_df = items(spark, *INITIAL_ROWS).withColumn(
        "modified", F.col("modified").cast("timestamp")
    )
    external_df.write.partitionBy("part").orc(f"{tmp_path}/theirs")
    tarn(f"restore {item} --layer bronze --format orc {tmp_path}/theirs")
    tarn(f"bronze-incremental {item} --source {tmp_path}/first")
    assert to_multiset(lake.bronze(ITEM).read()) == to_multiset(INITIAL_ROWS)


def test_load_without_source_is_rejected_before_spark_starts(capsys):
    with pytest.raises(SystemExit):
        main(["bronze-full", "--table", "address", "--lake", "anywhere"])
    assert "--source --database is required" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("command", "message"),
    [
        ("silver-incremental --table address", "run its full load first"),
        ("load --table address --layer bronze --mode full", "needs --source"),
        ("silver-full --table nope", "unknown table nope"),
        ("report key-quality", "needs --table"),
    ],
)
def test_usage_errors_print_message_and_exit_nonzero(lake, capsys, command, message):
    assert main([*command.split(), "--lake", lake.root]) == 1
    assert message in capsys.readouterr().err


def test_preview_reads_database_with_password_from_environment(
    spark, item, tmp_path, monkeypatch, capsys
):
    database = EmbeddedDatabase(spark)
    items(spark, *INITIAL_ROWS).write.jdbc(database.url, "shop_item")
    connection_config = {
        "url": database.url,
        "table": "shop_{table}",
        "user": "app",
        "password_env": "SHOP_PASSWORD",
    }
    (tmp_path / "shop.json").write_text(json.dumps(connection_config))
    # Dummy password used only by this test.
    monkeypatch.setenv("SHOP_PASSWORD", "made-up-password")
    tarn(
        f"preview --table {tmp_path}/item.json --database {tmp_path}/shop.json --rows 1"
    )
    output = capsys.readouterr().out
    assert "|1  |a " in output and "|2 " not in output


def test_cold_start_with_summary_followed_by_change_log_jobs(
    lake, awkward_tables, tmp_path, capsys
):
    source_option = f"--source {awkward_tables}/src_{{table}}.parquet"
    changes_option = f"--changes {awkward_tables}/source_changes.parquet"
    tarn(
        f"run cold-start --lake {lake.root} {source_option} --tables-at-once 3 --run-id first --summary"
    )
    tarn(
        f"backfill --lake {lake.root} --table customer {source_option} {changes_option} --at 2025-03-01"
    )
    tarn(f"dimension --lake {lake.root}")
    tarn(f"purge --lake {lake.root} {source_option}")
    tarn(
        f"rehearse --lake {tmp_path}/rehearsal --tables address {source_option} {changes_option}"
    )
    output = capsys.readouterr().out
    query = """
    SELECT customerid FROM source_changes ANTI JOIN src_customer USING (customerid)
    WHERE source_table = 'customer' AND customerid IS NOT NULL AND committed_at < TIMESTAMP '2025-03-01'
    GROUP BY customerid HAVING arg_max(change_type, change_id) <> 'delete'
    """
    deleted_customers = connect_duckdb(awkward_tables).sql(query).fetchall()
    assert len(deleted_customers) > 0
    for expected_text in (
        "conflict_keys",
        "2025-03-01 00:00:00",
        f"erased {len(deleted_customers)} customers",
        "|silver|",
    ):
        assert expected_text in output


def test_all_streaming_commands_run(spark, awkward_tables, tmp_path):
    lake = Exports(spark, awkward_tables).trial_lake(bronze=[ADDRESS], silver=[ADDRESS])
    lake_option = f"--lake {lake.root}"
    changes_option = f"--changes {awkward_tables}/source_changes.parquet"
    commands = [
        f"stream-bronze {lake_option} {changes_option} --tables address",
        f"stream-silver {lake_option} --table address",
        f"stream-mirror {lake_option} {changes_option} --table customeraddress --source {awkward_tables}/src_{{table}}.parquet",
        f"stream-counts {lake_option} {changes_option}",
        f"stream-signups {changes_option} --output {tmp_path}/signups",
    ]
    for index, command in enumerate(commands):
        tarn(f"{command} --checkpoint {tmp_path}/progress{index}")
    assert (
        lake.silver(ADDRESS).current().marks["followed_bronze"]
        == lake.bronze(ADDRESS).current().version
        == 2
    )
    assert_equals_sql(
        lake.mirror(CUSTOMER_ADDRESS).read(),
        get_query_sql(streams.stream_source_mirror),
        awkward_tables,
    )
    signups_df = spark.read.parquet(f"{tmp_path}/signups")
    assert_equals_sql(
        signups_df, get_query_sql(streams.stream_complete_signups), awkward_tables
    )


def test_supplied_history_schema_is_validated_before_writing_silver(
    spark, lake, item, tmp_path, capsys
):
    tarn(f"bronze-full {item} --source {tmp_path}/first")
    tarn(f"silver-full {item} --history {lake.bronze(ITEM).path}")
    items(spark, *INCREMENTAL_ROWS).drop("note").write.parquet(f"{tmp_path}/lacking")
    for command in (
        "silver-full",
        "silver-incremental",
        f"stream-silver --checkpoint {tmp_path}/progress",
    ):
        assert main(shlex.split(f"{command} {item} --history {tmp_path}/lacking")) == 1
        assert "item lacks the declared column note" in capsys.readouterr().err
    assert to_multiset(lake.silver(ITEM).read()) == to_multiset(INITIAL_ROWS)


def test_import_reports_missing_table_and_loads_remaining_tables(
    spark, lake, item, tmp_path, capsys
):
    assert (
        main(
            shlex.split(
                f"import absent first --lake {lake.root} --source {tmp_path}/{{table}}"
            )
        )
        == 1
    )
    assert "absent was refused" in capsys.readouterr().err
    assert to_multiset(spark.read.parquet(lake.path("bronze", "first"))) == to_multiset(
        INITIAL_ROWS
    )
