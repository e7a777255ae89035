"""Reports and approximate statistics computed from the Bronze history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tarn.operators.versions import get_rows_as_of
from tarn.queries.exports import Exports, union_table_reports
from tarn.reports import estimates, history
from tarn.tables import ADDRESS, ADDRESS_FIELDS, CUSTOMER, CUSTOMER_ADDRESS

AS_OF_TIMESTAMPS = (datetime(2023, 4, 1), datetime(2023, 10, 1), datetime(2024, 4, 1))


def customer_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer table as of three timestamps, six months apart."""
    return get_rows_as_of(
        Exports(spark, data_dir).read("bronze", CUSTOMER), CUSTOMER, AS_OF_TIMESTAMPS
    )


def address_validity_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the validity intervals of each address as a table and read it back."""
    data = Exports(spark, data_dir)
    intervals = history.validity_intervals(
        data.read("bronze", ADDRESS), ADDRESS, ADDRESS_FIELDS
    )
    return data.trial_lake().publish("address_intervals", intervals).read()


def address_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each address field change with its timestamp, old value and new value."""
    return history.field_changes(
        Exports(spark, data_dir).read("bronze", ADDRESS), ADDRESS, ADDRESS_FIELDS
    )


def territory_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer moves between territories per month."""
    return history.territory_moves(Exports(spark, data_dir).read("bronze", CUSTOMER))


def links_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each link version to the customer and address versions valid at its timestamp."""
    return history.links_point_in_time(*Exports(spark, data_dir).read_all("bronze"))


def daily_change_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's daily version count and trailing-window total."""
    data = Exports(spark, data_dir)
    return union_table_reports(
        lambda spec: history.daily_volume(data.read("bronze", spec), spec)
    )


def approx_history_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct keys and versions in each Bronze partition."""
    data = Exports(spark, data_dir)
    return union_table_reports(
        lambda spec: estimates.history_cardinality(data.read("bronze", spec), spec)
    )


def approx_version_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of version lifetime for each table."""
    data = Exports(spark, data_dir)
    return union_table_reports(
        lambda spec: estimates.version_lifetimes(data.read("bronze", spec), spec)
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer and address IDs that account for at least 1% of the link history."""
    return estimates.hot_keys(
        Exports(spark, data_dir).read("bronze", CUSTOMER_ADDRESS), CUSTOMER_ADDRESS.keys
    )
