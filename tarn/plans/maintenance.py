"""Maintenance jobs for Bronze: archiving, history repair, compaction and erasure of deleted customers."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarn.functions.frames import union_with_source_label
from tarn.operators.joins import semi_join, anti_join
from tarn.operators.versions import find_missing_versions, find_superseded_rows
from tarn.plans.bronze import load_incremental, union_with_archive
from tarn.plans.compaction import DEFAULT_FILE_BYTES, compact_table
from tarn.plans.dimension import dimension_table
from tarn.plans.erasures import erasure_log_table
from tarn.plans.rewrite import replace_rows
from tarn.session import run_concurrently
from tarn.sources import Source
from tarn.spec import TableSpec
from tarn.storage.lake import Lake
from tarn.storage.scratch import Scratch
from tarn.storage.table import ERASED, Snapshot
from tarn.streaming.bronze_append import quarantine
from tarn.tables import CUSTOMER, CUSTOMER_ADDRESS, TABLES


def run_maintenance(
    lake: Lake,
    source: Source,
    cutoff: datetime,
    max_file_bytes: int = DEFAULT_FILE_BYTES,
) -> None:
    """Archive, purge, load and compact Bronze. No step undoes another, and an interrupted run is safe to retry."""
    for spec in TABLES:
        source.check(spec)
    run_concurrently(
        lake.spark,
        lambda spec: archive_superseded(lake, spec, cutoff),
        TABLES,
        at_once=len(TABLES),
    )
    purge_deleted_customers(lake, source)
    run_concurrently(
        lake.spark,
        lambda spec: load_incremental(lake, spec, source),
        TABLES,
        at_once=len(TABLES),
    )
    tables = [
        get_table(spec) for spec in TABLES for get_table in (lake.bronze, lake.archive)
    ]
    run_concurrently(
        lake.spark,
        lambda table: compact_table(table, max_file_bytes),
        tables,
        at_once=len(tables),
    )


def archive_superseded(
    lake: Lake, spec: TableSpec, cutoff: datetime
) -> tuple[Snapshot, Snapshot]:
    """Archive the versions superseded as of the cutoff and return the Bronze and archive snapshots.

    Point-in-time state at or after the cutoff is unchanged. The archive is published first, so an interruption
    loses no data. Rows that are already archived are skipped, so a rerun creates no duplicates.
    """
    bronze = lake.bronze(spec).current()
    archive = lake.archive(spec).current(missing_ok=True)
    with Scratch(lake.spark) as scratch:
        superseded_df, metrics = scratch.keep_and_measure(
            find_superseded_rows(bronze.read(), spec, cutoff),
            partitions=F.collect_set(bronze.table.partition_label()),
        )
        archived_df = semi_join(archive.read(), superseded_df, spec.identity).to(
            superseded_df.schema
        )
        to_archive_df = anti_join(
            superseded_df, archived_df, superseded_df.columns, nulls_match=True
        )
        archive = archive.publish(add=archive.table.stage(to_archive_df, "retention"))
        delete_keys_df = superseded_df.select(spec.identity).distinct()
        return (
            replace_rows(
                bronze,
                spec.identity,
                delete_keys_df,
                partitions=set(metrics["partitions"]),
            ),
            archive,
        )


def repair_history(lake: Lake, spec: TableSpec) -> Snapshot:
    """Append to Bronze the distinct versions that exist only in Silver, e.g. after a restore from backup.

    Without them, the next default merge would revert those rows to older versions, and a full Silver load would
    lose keys.
    """
    bronze = lake.bronze(spec).current()
    history_df = union_with_archive(lake, spec, bronze)
    missing_df = find_missing_versions(
        lake.silver(spec).read().select(spec.columns), history_df, spec
    ).distinct()
    return bronze.publish(add=bronze.table.stage(missing_df, "repair"))


def purge_deleted_customers(lake: Lake, source: Source) -> DataFrame:
    """Erase customers that were deleted from the source, including their history and address links.

    Returns the erasure log entries: per customer, the number of rows deleted from each of the four main tables.
    The entries are published before any row is deleted, so the next call can resume an interrupted purge from
    them. The purge also covers the archives, mirrors, quarantines, conflict outputs and change feeds, as well as the
    customer dimension and the change log quarantine. Earlier snapshots of all these tables become unreadable, and
    their files are physically removed once each table's `leftovers` have been deleted.
    """
    deleted_customers_df = _find_deleted_customers(lake, source)
    erasure_log = erasure_log_table(lake).current(missing_ok=True)
    purge_id = erasure_log.marks.get("unfinished")
    if purge_id is None:
        purge_id = f"purge{erasure_log.version}"
        erasure_log = erasure_log.publish(
            add=erasure_log.table.stage(deleted_customers_df, purge_id),
            marks={"unfinished": purge_id},
        )
    erased_df = erasure_log.written_by(purge_id).read()
    tables = [
        *lake.existing_tables(CUSTOMER),
        *lake.existing_tables(CUSTOMER_ADDRESS),
        dimension_table(lake),
    ]
    snapshots = [
        table.current() for table in (*tables, quarantine(lake)) if table.exists()
    ]
    erase_rows = partial(
        replace_rows,
        on=CUSTOMER.keys,
        removed=erased_df,
        marks=None if erased_df.isEmpty() else {ERASED: purge_id},
    )
    run_concurrently(lake.spark, erase_rows, snapshots, at_once=len(snapshots))
    erasure_log.publish(marks={"unfinished": None})
    return erased_df


def _find_deleted_customers(lake: Lake, source: Source) -> DataFrame:
    """Find deleted customers and count their rows in a single aggregation over the customer ids of all five tables."""
    tables = {
        "bronze_customer_rows": lake.bronze(CUSTOMER).read(),
        "silver_customer_rows": lake.silver(CUSTOMER).current(missing_ok=True).read(),
        "bronze_link_rows": lake.bronze(CUSTOMER_ADDRESS).read(),
        "silver_link_rows": lake.silver(CUSTOMER_ADDRESS)
        .current(missing_ok=True)
        .read(),
        "source_rows": source.read(CUSTOMER),
    }
    return (
        union_with_source_label("found_in", tables, CUSTOMER.keys)
        .filter(F.col("customerid").isNotNull())
        .groupBy("customerid")
        .agg(*[F.count_if(F.col("found_in") == name).alias(name) for name in tables])
        .filter("source_rows = 0 AND bronze_customer_rows + silver_customer_rows > 0")
        .drop("source_rows")
    )
