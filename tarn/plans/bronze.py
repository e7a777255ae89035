"""Ingest source data into Bronze, the history of row versions.

Each load returns the published snapshot, whose `added()` gives the rows that the load wrote. All loads exclude the
address links of erased customers.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarn.operators.validation import count_duplicates, split_by_outcome
from tarn.operators.versions import find_missing_rows, find_missing_versions
from tarn.plans.erasures import exclude_erased_links
from tarn.sources import Source
from tarn.spec import TableSpec
from tarn.storage.lake import Lake
from tarn.storage.scratch import Scratch
from tarn.storage.table import Files, Marks, Snapshot
from tarn.tables import ROWGUID_BYTES

log = logging.getLogger(__name__)


class MatchMode(str, Enum):
    """How to determine whether a source row has already been loaded."""

    # Match on key and version. Nulls never match, so rows with a null in either are appended on every run.
    VERSION = "version"
    # Match on key and version with null-safe equality, which makes reruns idempotent.
    NULL_SAFE = "null-safe"
    # Match on all columns. This also detects updates that did not change the version.
    CONTENT = "content"


def load_full(
    lake: Lake,
    spec: TableSpec,
    source: Source,
    max_rows: int | None = None,
    marks: Marks | None = None,
) -> Snapshot:
    """Overwrite the history with the current contents of the source.

    Set `max_rows` for a trial load, which creates the table and leaves the remaining rows to the incremental load.
    """
    source_df = (
        source.read(spec) if max_rows is None else source.read_first(spec, max_rows)
    )
    return lake.bronze(spec).replace(exclude_erased_links(lake, spec, source_df), marks)


def load_incremental(
    lake: Lake,
    spec: TableSpec,
    source: Source,
    match: MatchMode = MatchMode.VERSION,
    keep_added_columns: bool = False,
    marks: Marks | None = None,
) -> Snapshot:
    """Append the source rows that are in neither the history nor its archive, including late-arriving rows.

    `keep_added_columns` enables schema evolution: undeclared source columns are stored too. New columns are
    logged, reported by the snapshot's `added_columns()`, and read as null in older rows.
    """
    base_snapshot = lake.bronze(spec).current()
    match = MatchMode(match)
    source_df = exclude_erased_links(lake, spec, source.read(spec, keep_added_columns))
    existing_df = union_with_archive(lake, spec, base_snapshot)
    if match is MatchMode.CONTENT:
        missing_df = find_missing_rows(source_df, existing_df)
    else:
        missing_df = find_missing_versions(
            source_df, existing_df, spec, nulls_match=match is MatchMode.NULL_SAFE
        )
    return _append(base_snapshot, base_snapshot.table.stage(missing_df), marks)


def load_after_watermark(
    lake: Lake, spec: TableSpec, source: Source, keep_added_columns: bool = False
) -> Snapshot:
    """Append the source rows that are newer than the high watermark, the latest version in Bronze.

    The filter is pushed down to the source and the history is not scanned, which makes this the cheapest load.
    The trade-off is that backdated rows and rows with a null version are missed. The new watermark is committed
    together with the rows, and is recomputed if another job has modified Bronze since the last load.
    """
    base_snapshot = lake.bronze(spec).current()
    watermark = base_snapshot.own_mark("watermark") or _get_max_version(
        base_snapshot, spec
    )
    new_rows_df = source.read_newer(spec, watermark, keep_added_columns)
    staged_files = base_snapshot.table.stage(
        exclude_erased_links(lake, spec, new_rows_df)
    )
    return _append(
        base_snapshot,
        staged_files,
        {"watermark": _get_max_version(staged_files, spec) or watermark},
    )


def load_validated(
    lake: Lake,
    spec: TableSpec,
    source: Source,
    reject_rules: Mapping[str, Column] | None = None,
) -> tuple[Snapshot, Snapshot]:
    """Overwrite Bronze with the valid source rows and the quarantine with the rest, and return both snapshots.

    `reject_rules` maps names to additional conditions that reject a row. The default rejects a malformed `rowguid`.
    """
    if reject_rules is None:
        is_bad_rowguid = ~F.length("rowguid").eqNullSafe(ROWGUID_BYTES)
        reject_rules = (
            {"bad_rowguid": is_bad_rowguid} if "rowguid" in spec.columns else {}
        )
    with Scratch(lake.spark) as scratch:
        # Materialise the source once, so that the two outputs reconcile with it even under concurrent writes.
        counted_df = scratch.keep(
            count_duplicates(exclude_erased_links(lake, spec, source.read(spec)), spec)
        )
        accepted_df, rejected_df = split_by_outcome(counted_df, spec, reject_rules)
        quarantine_snapshot = lake.quarantine(spec).replace(rejected_df)
        return lake.bronze(spec).replace(accepted_df), quarantine_snapshot


def union_with_archive(lake: Lake, spec: TableSpec, bronze: Snapshot) -> DataFrame:
    """Return the full history: the rows of a Bronze snapshot plus any archived rows."""
    archive = lake.archive(spec)
    return (
        bronze.read().unionByName(archive.read(), allowMissingColumns=True)
        if archive.exists()
        else bronze.read()
    )


def _append(
    base_snapshot: Snapshot, staged_files: Files, marks: Marks | None
) -> Snapshot:
    new_snapshot = base_snapshot.publish(add=staged_files, marks=marks)
    if added_columns := new_snapshot.added_columns():
        log.warning(
            "%s has gained the source's new column %s",
            new_snapshot.table.path,
            ", ".join(added_columns),
        )
    return new_snapshot


def _get_max_version(files: Files, spec: TableSpec) -> str | None:
    """Return the maximum version as a string whose meaning does not depend on the session time zone."""
    max_version = F.max(spec.version)
    if spec.schema[spec.version].dataType.typeName() == "timestamp":
        max_version = F.date_format(max_version, "yyyy-MM-dd HH:mm:ss.SSSSSSXXX")
    return files.read().agg(max_version.cast("string")).first()[0]
