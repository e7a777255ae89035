"""Lake maintenance jobs: retention, repair and purging."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.functions.frames import prepend_labels, union_by_name
from tarn.plans import maintenance
from tarn.queries.exports import Exports, common_columns
from tarn.tables import ADDRESS, CUSTOMER, CUSTOMER_ADDRESS, TABLES

RETENTION_CUTOFF = datetime(2024, 1, 1)


def bronze_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive address versions superseded by the cutoff and return all versions, with their location in `kept_in`."""
    lake = Exports(spark, data_dir).trial_lake(bronze=[ADDRESS])
    tables = maintenance.archive_superseded(lake, ADDRESS, RETENTION_CUTOFF)
    return union_by_name(
        table.read().withColumn("kept_in", F.lit(name))
        for name, table in zip(("bronze", "archive"), tables)
    )


def bronze_repair_from_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing Bronze link versions from Silver and return the restored rows."""
    lake = Exports(spark, data_dir).trial_lake(
        bronze=[CUSTOMER_ADDRESS], silver=[CUSTOMER_ADDRESS]
    )
    return maintenance.repair_history(lake, CUSTOMER_ADDRESS).added().read()


def purge_deleted_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge customers deleted from the source and return an audit record of the rows removed for each."""
    data = Exports(spark, data_dir)
    specs = (CUSTOMER, CUSTOMER_ADDRESS)
    return maintenance.purge_deleted_customers(
        data.trial_lake(bronze=specs, silver=specs), data.source
    )


def upkeep_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all Bronze and archive rows after archiving, purging, loading and compacting."""
    data = Exports(spark, data_dir)
    lake = data.trial_lake(bronze=TABLES)
    maintenance.run_maintenance(lake, data.source, RETENTION_CUTOFF)
    return union_by_name(
        prepend_labels(
            get_table(spec).read().select(common_columns(spec)),
            kept_in=name,
            source_table=spec.name,
        )
        for spec in TABLES
        for name, get_table in (("bronze", lake.bronze), ("archive", lake.archive))
    )
