"""Compact the small files that repeated appends leave in a Bronze table."""

from __future__ import annotations

import json
import math
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarn.errors import LakeError
from tarn.spec import TableSpec
from tarn.storage.lake import Lake
from tarn.storage.partitions import get_partition_label
from tarn.storage.table import Files, Snapshot, StoredTable

WRITER_NAME = "compaction"
DEFAULT_FILE_BYTES = 128 * 2**20
# A file's size is known only after it is written, so leave headroom: target `PLANNED_FILL` of the size
# limit, and roll over to a new file at `MAX_FILL`.
PLANNED_FILL, MAX_FILL = 0.85, 0.95


def compact(
    lake: Lake, spec: TableSpec, max_file_bytes: int = DEFAULT_FILE_BYTES
) -> Snapshot:
    """Compact a table's history; see `compact_table`."""
    return compact_table(lake.bronze(spec), max_file_bytes)


def compact_table(
    table: StoredTable, max_file_bytes: int = DEFAULT_FILE_BYTES
) -> Snapshot:
    """Deduplicate the table and rewrite it into a few files sorted by key, each at most `max_file_bytes`.

    Partitions with no writes since they were last compacted to this size are skipped. Of the rest, only
    those too large for a single file are scanned before the rewrite, to plan their file counts.
    """
    base_snapshot = table.current()
    input_files: Files = base_snapshot
    if base_snapshot.marks.get("compacted_to") == max_file_bytes:
        input_files = base_snapshot.in_partitions(
            base_snapshot.without(base_snapshot.written_by(WRITER_NAME)).partitions()
        )
    large_partitions = {
        label
        for label, stats in _summarise_partition_files(
            input_files, max_file_bytes
        ).items()
        if stats.planned_files > 1
    }
    approx_distinct_count = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    row_stats = _measure(
        input_files.in_partitions(large_partitions),
        approx_distinct_count,
        max_file_bytes,
    )
    deduped_df = input_files.read().distinct()
    compacted_files = (
        None
        if input_files.is_empty
        else _stage_compacted_files(
            deduped_df, input_files, row_stats, max_file_bytes, first_try=True
        )
    )
    return base_snapshot.publish(
        add=compacted_files, drop=input_files, marks={"compacted_to": max_file_bytes}
    )


class _PartitionFileStats(NamedTuple):
    """A partition's file count, largest file size in bytes, and target file count based on its total size."""

    files: int
    largest: int
    planned_files: int


class _PartitionRowStats(NamedTuple):
    """A partition's row count and the estimated number of rows that fit in one file."""

    rows: int
    fitting: float

    @property
    def planned_files(self) -> int:
        return math.ceil(self.rows / (PLANNED_FILL * self.fitting))


def _stage_compacted_files(
    df: DataFrame,
    files: Files,
    row_stats: dict[str, _PartitionRowStats],
    max_file_bytes: int,
    first_try: bool,
) -> Files:
    """Stage `df`, the rows of `files`, using the planned file counts. Partitions not in `row_stats` get one file.

    Retry partitions with an oversized file and, after the first attempt only, those with far too many files.
    """
    table = files.table
    file_counts = dict.fromkeys(sorted(files.partitions()), 1)
    file_counts |= {label: stats.planned_files for label, stats in row_stats.items()}
    row_limits = [
        int(MAX_FILL * stats.fitting)
        for stats in row_stats.values()
        if stats.planned_files > 1
    ]
    if 0 in row_limits:
        raise LakeError(
            f"single rows of {table.path} do not fit into files of {max_file_bytes} bytes"
        )
    repartitioned_df = _repartition_by_output_file(
        df, table.partition_label(), file_counts
    )
    staged_files = table.stage(
        repartitioned_df,
        WRITER_NAME,
        rebalance=False,
        rows_per_file=min(row_limits, default=0),
    )
    retry_partitions = {
        label
        for label, stats in _summarise_partition_files(
            staged_files, max_file_bytes
        ).items()
        if stats.largest > max_file_bytes
        or (first_try and stats.planned_files < PLANNED_FILL * stats.files)
    }
    if not retry_partitions:
        return staged_files
    retry_files = staged_files.in_partitions(retry_partitions)
    row_stats = _measure(retry_files, F.sum("rows"), max_file_bytes)
    return staged_files.without(retry_files).plus(
        _stage_compacted_files(
            retry_files.read(), retry_files, row_stats, max_file_bytes, first_try=False
        )
    )


def _summarise_partition_files(
    files: Files, max_file_bytes: int
) -> dict[str, _PartitionFileStats]:
    """Compute per-partition file statistics from the file listing, without opening any file."""
    file_bytes = F.col("_bytes")
    partition_dir = F.regexp_extract(files.table.entry_of(F.col("_file")), "(/.*)/", 1)
    planned_files = F.ceil(F.sum(file_bytes) / (PLANNED_FILL * max_file_bytes))
    stats_df = (
        files.listing()
        .groupBy(partition_dir)
        .agg(F.count("*"), F.max(file_bytes), planned_files)
    )
    return {
        get_partition_label(dir_name): _PartitionFileStats(*stats)
        for dir_name, *stats in stats_df.collect()
    }


def _measure(
    files: Files, row_count: Column, max_file_bytes: int
) -> dict[str, _PartitionRowStats]:
    """Compute per-partition row statistics in one scan. `row_count` is an aggregate over `_collect_file_stats`."""
    file_rows = F.col("rows")
    file_bytes = F.col("bytes")
    bytes_per_row = F.greatest(
        F.sum(file_bytes) / F.sum(file_rows),
        F.max(F.when(file_bytes > max_file_bytes, file_bytes / file_rows)),
    )
    stats_df = (
        _collect_file_stats(files)
        .groupBy("label")
        .agg(row_count, max_file_bytes / bytes_per_row)
    )
    return {label: _PartitionRowStats(*stats) for label, *stats in stats_df.collect()}


def _repartition_by_output_file(
    df: DataFrame, label: Column, file_counts: dict[str, int]
) -> DataFrame:
    """Repartition to one task per output file. Rows are distinct, so hashing them balances files despite key skew."""
    task_offsets = dict(zip(file_counts, accumulate(file_counts.values(), initial=0)))
    num_files, task_offset = (
        F.from_json(F.lit(json.dumps(by_label)), "map<string, int>")[label]
        for by_label in (file_counts, task_offsets)
    )
    task_id = task_offset + F.pmod(F.xxhash64(*df.columns), num_files)
    return df.repartitionById(sum(file_counts.values()), task_id.cast("int"))


def _collect_file_stats(files: Files) -> DataFrame:
    """Return each file's partition `label`, `bytes`, `rows` and HLL `sketch`. Only the sketch reads column data."""
    table = files.table
    sketch = F.hll_sketch_agg(F.xxhash64(*files.schema.fieldNames())).alias("_sketch")
    per_file_df = (
        files.read_located()
        .groupBy(table.partition, "_file", "_bytes")
        .agg(F.count("*").alias("_rows"), sketch)
    )
    stats_df = per_file_df.select(table.partition_label(), "_bytes", "_rows", "_sketch")
    return stats_df.toDF("label", "bytes", "rows", "sketch")
