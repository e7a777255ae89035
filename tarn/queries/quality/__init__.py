"""Data quality checks for the source and the lake layers."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tarn.queries.exports import Exports, union_table_reports, with_id_columns
from tarn.reports import change_log, loads, profiles
from tarn.spec import TableSpec
from tarn.tables import ADDRESS, CUSTOMER, CUSTOMER_ADDRESS

EXPORTED_LAYERS = ("src", "bronze", "silver")


def _union_export_reports(
    data: Exports, report_fn: Callable[[Mapping[str, DataFrame], TableSpec], DataFrame]
) -> DataFrame:
    df = union_table_reports(
        lambda spec: report_fn(
            {layer: data.read(layer, spec) for layer in EXPORTED_LAYERS}, spec
        )
    )
    return df.select("layer", *df.drop("layer").columns)


def pending_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links that an incremental Bronze load would append, with the reason for each."""
    data = Exports(spark, data_dir)
    spec = CUSTOMER_ADDRESS
    return loads.pending_versions(
        data.read("src", spec), data.read("bronze", spec), spec
    )


def merge_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the existing keys in all three tables whose update a merge would reject."""
    data = Exports(spark, data_dir)

    def find_conflicts(spec: TableSpec) -> DataFrame:
        return with_id_columns(
            loads.merge_conflicts(
                data.read("bronze", spec), data.read("silver", spec), spec
            ),
            spec,
        )

    return union_table_reports(find_conflicts)


def silent_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source customers that were edited without a new modification date."""
    data = Exports(spark, data_dir)
    return loads.silent_edits(
        data.read("src", CUSTOMER), data.read("bronze", CUSTOMER), CUSTOMER
    )


def source_silver_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the addresses that differ between the source and Silver."""
    data = Exports(spark, data_dir)
    return loads.reconcile(
        data.read("src", ADDRESS), data.read("silver", ADDRESS), ADDRESS
    )


def silver_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far each Silver table is behind or ahead of its Bronze table."""
    data = Exports(spark, data_dir)
    return union_table_reports(
        lambda spec: loads.freshness(
            data.read("bronze", spec), data.read("silver", spec), spec
        )
    )


def layer_partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, key and date statistics for each partition of the source, Bronze and Silver."""
    return _union_export_reports(Exports(spark, data_dir), profiles.partition_counts)


def key_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how well the key and modification date identify rows, per table and layer."""
    return _union_export_reports(Exports(spark, data_dir), profiles.key_quality)


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls, distinct values and value lengths of each source column."""
    data = Exports(spark, data_dir)
    return union_table_reports(
        lambda spec: profiles.column_profile(data.read("src", spec))
    )


def suspect_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes that indicate a gap in the change log, or that loads by modification date would miss."""
    data = Exports(spark, data_dir)

    def find_suspect_changes(spec: TableSpec) -> DataFrame:
        return with_id_columns(
            change_log.suspect_changes(data.read("src", spec), data.change_log(), spec),
            spec,
        )

    return union_table_reports(find_suspect_changes)


def load_schedule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the logged writes to each table that hourly, daily and weekly loads would miss."""
    data = Exports(spark, data_dir)

    def compute_coverage(spec: TableSpec) -> DataFrame:
        initial_history = data.read("bronze", spec).union(data.read("src", spec))
        return change_log.schedule_coverage(initial_history, data.change_log(), spec)

    return union_table_reports(compute_coverage)
