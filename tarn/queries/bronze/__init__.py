"""Queries that run the Bronze loads."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.plans import bronze
from tarn.plans.bronze import MatchMode
from tarn.plans.replay import backfill
from tarn.queries.exports import Exports
from tarn.spec import TableSpec
from tarn.tables import ADDRESS, CUSTOMER, CUSTOMER_ADDRESS

PREVIEW_ROWS = 5
TRIAL_LOAD_ROWS = 10
MISSED_LOAD_TIMES = (datetime(2025, 1, 1), datetime(2025, 2, 1), datetime(2025, 3, 1))


def _load_full(
    exports: Exports, spec: TableSpec, max_rows: int | None = None
) -> DataFrame:
    return bronze.load_full(exports.trial_lake(), spec, exports.source, max_rows).read()


def source_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five source customers as a sanity check before loading."""
    return Exports(spark, data_dir).source.read_first(CUSTOMER, PREVIEW_ROWS)


def full_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Bronze customers after a full load of the current source."""
    return _load_full(Exports(spark, data_dir), CUSTOMER)


def full_customeraddress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Bronze customer-address links after a full load of the current source."""
    return _load_full(Exports(spark, data_dir), CUSTOMER_ADDRESS)


def full_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Bronze addresses after a full load of the current source."""
    return _load_full(Exports(spark, data_dir), ADDRESS)


def capped_cold_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Bronze customer-address links after a full load limited to ten rows."""
    return _load_full(Exports(spark, data_dir), CUSTOMER_ADDRESS, TRIAL_LOAD_ROWS)


def incremental_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers appended by an incremental load of rows newer than Bronze's high watermark."""
    exports = Exports(spark, data_dir)
    return (
        bronze.load_after_watermark(
            exports.trial_lake(bronze=[CUSTOMER]), CUSTOMER, exports.source
        )
        .added()
        .read()
    )


def validated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every source address with its validation `outcome`, read back from Bronze and the quarantine table."""
    exports = Exports(spark, data_dir)
    accepted, quarantined = bronze.load_validated(
        exports.trial_lake(), ADDRESS, exports.source
    )
    return (
        accepted.read()
        .withColumn("outcome", F.lit("accepted"))
        .unionByName(quarantined.read())
    )


def backfill_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers appended by backfilling three missed monthly loads, each with its `load_time`."""
    exports = Exports(spark, data_dir)
    return backfill(
        exports.trial_lake(bronze=[CUSTOMER]),
        CUSTOMER,
        exports.source,
        exports.change_log(),
        MISSED_LOAD_TIMES,
    )
