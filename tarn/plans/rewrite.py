"""Copy-on-write row changes that rewrite as few of a stored table's files as is practical.

A single scan of the join keys finds the files that contain affected rows, and only those are read in full and
rewritten. Small files in a changed partition are compacted along with them, so that frequent small changes do
not accumulate small files. Unchanged partitions keep all their files.

Only one row per folder is collected to the driver, and a snapshot lists at most `MAX_SKIPPED_FILES` excluded files per
folder. Above that limit, the whole folder is rewritten. A plain table cannot exclude individual files, so it is
rewritten by whole partitions.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarn.functions.frames import union_by_name
from tarn.operators.joins import key_range_filter, lookup_join
from tarn.storage.partitions import get_partition_label
from tarn.storage.table import EXCEPT, Files, Marks, Snapshot, split_entry

SMALL_FILE_BYTES = 8 * 2**20
MAX_SKIPPED_FILES = 256


@dataclass(frozen=True)
class RewritePlan:
    """A snapshot's files, split into those to rewrite (`outdated`) and those to retain (`spared`)."""

    before: Snapshot
    outdated: Files
    spared: Files

    @classmethod
    def of_partitions(cls, before: Snapshot, labels: Collection[str]) -> RewritePlan:
        """Plan a rewrite of all files in the partitions with the given labels."""
        outdated = before.in_partitions(labels)
        return cls(before, outdated, before.without(outdated))

    def publish(self, rows: DataFrame, marks: Marks | None = None) -> Snapshot:
        """Publish a snapshot in which `rows` replace the contents of the outdated files."""
        staged = self.before.table.stage(rows, "rewrite")
        return self.before.publish(
            add=self.spared.plus(staged), drop=self.before, marks=marks
        )


def plan_rewrite(
    before: Snapshot, on: Sequence[str], affected_df: DataFrame, added: DataFrame
) -> RewritePlan:
    """Find the files to rewrite when inserting `added` and changing the rows that match `affected_df`.

    `affected_df` must have at most one row per value of the join keys `on`.
    """
    partition_label = before.table.partition_label().alias("_label")
    matched_df = lookup_join(
        before.read_located().filter(key_range_filter(affected_df, on[0])),
        affected_df.select(*on),
        on,
        "left_semi",
    )
    if before.table.plain:
        return RewritePlan.of_partitions(
            before,
            {
                label
                for (label,) in matched_df.select(partition_label).distinct().collect()
            },
        )

    folder_stats = _summarise_files_by_folder(
        before,
        union_by_name(
            [
                matched_df.select("_file"),
                before.listing(),
                added.select(partition_label),
            ],
            True,
        ),
    ).collect()
    changed_partitions = {row["_label"] for row in folder_stats} | {
        get_partition_label(row["folder"]) for row in folder_stats if row["hit"]
    }
    changed_folders = {
        row["folder"]: row
        for row in folder_stats
        if row["folder"] and get_partition_label(row["folder"]) in changed_partitions
    }
    outdated_entries, retained_entries = [], []
    for entry in before.entries:
        folder, skipped_files = split_entry(entry)
        files_to_rewrite = (
            sorted({*changed_folders[folder]["hit"], *changed_folders[folder]["small"]})
            if folder in changed_folders
            else []
        )
        if files_to_rewrite and (
            len(files_to_rewrite) == changed_folders[folder]["files"]
            or len(files_to_rewrite + skipped_files) > MAX_SKIPPED_FILES
        ):
            outdated_entries.append(entry)
        else:
            outdated_entries += [f"{folder}/{name}" for name in files_to_rewrite]
            retained_entries.append(EXCEPT.join([entry, *files_to_rewrite]))
    return RewritePlan(
        before,
        before.with_entries(outdated_entries),
        before.with_entries(retained_entries),
    )


def replace_rows(
    before: Snapshot,
    on: Sequence[str],
    removed: DataFrame,
    added: DataFrame | None = None,
    marks: Marks | None = None,
    partitions: Collection[str] | None = None,
) -> Snapshot:
    """Delete the rows that match `removed` on the join keys `on`, insert `added`, and publish the result.

    `removed` must have at most one row per value of `on`. Both DataFrames are read twice, so they should be
    materialised if they are expensive to compute. If the labels of all partitions with a matching row are known,
    pass them as `partitions` to skip the table scan and rewrite those partitions in full.
    """
    if added is None:
        added = before.with_entries(()).read()
    if partitions is None:
        rewrite_plan = plan_rewrite(before, on, removed, added)
    else:
        rewrite_plan = RewritePlan.of_partitions(before, partitions)
    retained_df = lookup_join(
        rewrite_plan.outdated.read(), removed.select(*on), on, "left_anti"
    )
    return rewrite_plan.publish(
        retained_df.unionByName(added, allowMissingColumns=True), marks
    )


def _summarise_files_by_folder(before: Snapshot, files_df: DataFrame) -> DataFrame:
    """Return each folder's file count (`files`) and the names of its matched (`hit`) and `small` files.

    Each list is capped at `MAX_SKIPPED_FILES + 1` names, which is enough to detect that the limit is exceeded.
    Rows of `files_df` that have a size come from the file listing. The others hold either the file of an affected
    row or a partition label.
    """
    entry = before.table.entry_of(F.col("_file"))
    file_size = F.col("_bytes")

    def collect_file_names(condition: Column) -> Column:
        return F.slice(
            F.collect_set(F.when(condition, F.substring_index(entry, "/", -1))),
            1,
            MAX_SKIPPED_FILES + 1,
        )

    by_folder = files_df.distinct().groupBy(
        "_label", F.regexp_replace(entry, "/[^/]*$", "").alias("folder")
    )
    return by_folder.agg(
        F.count(file_size).alias("files"),
        collect_file_names(file_size.isNull()).alias("hit"),
        collect_file_names(file_size < SMALL_FILE_BYTES).alias("small"),
    )
