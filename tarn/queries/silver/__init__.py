"""Silver loads, which read the exported Bronze history in place."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tarn.operators.merge import MergeRules
from tarn.plans import silver
from tarn.queries.exports import Exports
from tarn.reports.outcomes import partition_outcomes
from tarn.spec import TableSpec
from tarn.tables import ADDRESS, CUSTOMER, CUSTOMER_ADDRESS

SELECTED_COLUMNS = ("territoryid", "customertype", "modifieddate")


def _load_full(data: Exports, spec: TableSpec, settle_ties: bool = False) -> DataFrame:
    return silver.load_full(
        data.trial_lake(), spec, data.read("bronze", spec), settle_ties
    ).read()


def full_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild Silver customers from the latest Bronze rows for each customer."""
    return _load_full(Exports(spark, data_dir), CUSTOMER)


def full_customeraddress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild Silver links from the latest Bronze rows for each link."""
    return _load_full(Exports(spark, data_dir), CUSTOMER_ADDRESS)


def full_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild Silver addresses from the latest Bronze rows for each address."""
    return _load_full(Exports(spark, data_dir), ADDRESS)


def full_one_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild Silver addresses, breaking ties so that each key has exactly one row."""
    return _load_full(Exports(spark, data_dir), ADDRESS, settle_ties=True)


def merge_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge addresses into Silver and return the inserted or changed rows from the change feed."""
    data = Exports(spark, data_dir)
    lake = data.trial_lake(silver=[ADDRESS])
    silver.load_incremental(lake, ADDRESS, data.read("bronze", ADDRESS), feed=True)
    return silver.read_change_feed(lake, ADDRESS).select(
        "change_type", *ADDRESS.columns
    )
