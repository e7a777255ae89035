"""Loads from Bronze into Silver, which holds the latest rows for each key.

Both loads read the lake's Bronze table unless they are given a different `history`, such as a plain Parquet
folder maintained by another job. Each returns the snapshot it published.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarn.errors import (
    MergeConflictError,
    MissingTableError,
    PartialFailureError,
    SchemaError,
)
from tarn.functions.frames import empty_dataframe
from tarn.operators.joins import broadcast_if_small, lookup_join, anti_join
from tarn.operators.merge import MergeCounts, MergePlan, MergeRules, plan_merge
from tarn.operators.versions import (
    find_duplicate_keys,
    get_latest_rows,
    deduplicate_by_key,
    filter_valid_rows,
)
from tarn.plans.rewrite import plan_rewrite
from tarn.session import run_concurrently
from tarn.sources.history import read_history
from tarn.sources.schema import conform_to_schema
from tarn.spec import TableSpec
from tarn.storage.lake import Lake
from tarn.storage.scratch import Scratch
from tarn.storage.table import Marks, Snapshot, StoredTable


def load_full(
    lake: Lake,
    spec: TableSpec,
    history: DataFrame | None = None,
    settle_ties: bool = False,
    marks: Marks | None = None,
) -> Snapshot:
    """Overwrite Silver with the latest rows per key, keeping all tied rows or, with `settle_ties`, the greatest."""
    marks = dict(marks or {})
    if history is None:
        bronze = lake.bronze(spec).current()
        history = bronze.read()
        marks["caught_up"] = _build_merge_marks(
            bronze, MergeRules(settle_ties=settle_ties)
        )
    history = conform_to_schema(history, spec)
    if settle_ties:
        published = lake.silver(spec).replace(deduplicate_by_key(history, spec), marks)
        if "caught_up" in marks:
            _record_ties(
                lake.ties(spec), empty_dataframe(lake.spark, spec.schema), published
            )
        return published
    if "caught_up" not in marks:
        return lake.silver(spec).replace(get_latest_rows(history, spec), marks)
    with Scratch(lake.spark) as scratch:
        # A single pass over keys and versions identifies both superseded and tied rows.
        duplicate_keys_df, counts = scratch.keep_and_measure(
            find_duplicate_keys(history, spec),
            keys=F.count("*"),
            tied=F.count_if("_tied"),
        )
        latest_df = get_latest_rows(
            history,
            spec,
            broadcast_if_small(duplicate_keys_df.drop("_tied"), counts["keys"]),
        )
        published = lake.silver(spec).replace(latest_df, marks)
        tied_df = _filter_to_duplicate_keys(
            published.read(),
            duplicate_keys_df.filter("_tied").select(*spec.keys),
            counts["tied"],
        )
        _record_ties(lake.ties(spec), tied_df, published, has_rows=counts["tied"] > 0)
        return published


def load_incremental(
    lake: Lake,
    spec: TableSpec,
    history: DataFrame | None = None,
    rules: MergeRules = MergeRules(),
    *,
    living: DataFrame | None = None,
    strict: bool = False,
    feed: bool = False,
    new_only: bool = True,
    marks: Marks | None = None,
) -> Snapshot:
    """Upsert the latest rows for each key into Silver. Unchanged partitions keep their files.

    The candidate rows of rejected updates overwrite the table's conflict output. With `strict`, any
    conflict fails the load before Silver is modified. Keys missing from `living` are deleted. With
    `feed`, the changed rows are also appended to the table's change feed.

    With `new_only`, a merge from the lake's Bronze table processes only the keys with a new version since the last
    Silver load. Silver, the conflict output and `strict` behave the same, but the counts cover only those keys.
    The load falls back to merging the full history when this optimisation could change the result.
    """
    before = lake.silver(spec).current()
    marks, processed_df = dict(marks or {}), None
    known_ties = lake.ties(spec).at(0)
    if history is None:
        bronze = lake.bronze(spec).current()
        if (
            new_only
            and living is None
            and (
                last_merged := _get_last_merged_snapshot(
                    bronze, before, lake.ties(spec), rules
                )
            )
        ):
            history = bronze.without(last_merged).read()
            processed_df = last_merged.read()
            known_ties = lake.ties(spec).current()
        else:
            history = bronze.read()
        if living is None:
            marks["caught_up"] = _build_merge_marks(bronze, rules)

    with Scratch(lake.spark) as scratch:
        plan = plan_merge(
            before.read(),
            conform_to_schema(history, spec),
            spec,
            scratch,
            rules,
            living,
            processed_df,
        )
        marks["merge"] = asdict(plan.counts)
        unresolved_ties_df = known_ties.read()
        if not known_ties.is_empty:
            unresolved_ties_df = scratch.keep(
                anti_join(
                    unresolved_ties_df, filter_valid_rows(history, spec), spec.keys
                )
            )
        conflicts = _overwrite_small_table(
            lake.conflicts(spec), plan.refused.unionByName(unresolved_ties_df)
        )
        if strict and not conflicts.is_empty:
            conflict_count = conflicts.read().count()
            raise MergeConflictError(
                f"{conflict_count} candidate rows are tied for a stored key; see {conflicts.table.path}"
            )
        published = _apply_merge_plan(
            plan, before, lake.change_feed(spec) if feed else None, marks
        )
        if "caught_up" in marks:
            _record_ties(
                lake.ties(spec), plan.tied.unionByName(unresolved_ties_df), published
            )
        return published


def merge_histories(
    lake: Lake, specs: Sequence[TableSpec], folders: Mapping[str, str]
) -> None:
    """Merge each table from its history folder in `folders`. All folders are validated before the first write.

    A table whose folder is missing or lacks a column is skipped. The others are merged, and then a
    `PartialFailureError` is raised.
    """
    valid_histories, errors = [], {}
    for spec in specs:
        try:
            valid_histories.append(
                (spec, read_history(lake.spark, folders[spec.name], spec))
            )
        except (SchemaError, MissingTableError) as error:
            errors[spec.name] = error
    run_concurrently(
        lake.spark,
        lambda load_args: load_incremental(lake, *load_args),
        valid_histories,
        at_once=len(valid_histories),
    )
    if errors:
        raise PartialFailureError(errors)


def get_merge_counts(snapshot: Snapshot) -> MergeCounts:
    """Return the counts recorded by the merge that published this snapshot."""
    return MergeCounts(**snapshot.own_mark("merge"))


def read_change_feed(lake: Lake, spec: TableSpec, after_version: int = 0) -> DataFrame:
    """Read the changes from merges committed after a Silver version, with `change_type` and `silver_version`."""
    last_committed_version = lake.silver(spec).current().marked_at.get("feed", 0)
    feed_df = lake.change_feed(spec).current(missing_ok=True).read()
    return feed_df.filter(
        F.col("silver_version").between(after_version + 1, last_committed_version)
    )


def is_change_feed_complete(silver: Snapshot, after_version: int) -> bool:
    """Return whether the change feed contains every change between `after_version` and this snapshot.

    Full loads, purges, streaming writes and merges without `feed` leave gaps in the feed.
    """
    snapshots = map(silver.table.at, range(after_version, silver.version + 1))
    return all(
        after.own_mark("feed") or after.entries == before.entries
        for before, after in pairwise(snapshots)
    )


def _build_merge_marks(bronze: Snapshot, rules: MergeRules) -> Marks:
    """Build the mark that records which Bronze version was merged into Silver, and with which rules."""
    return {"bronze_version": bronze.version, "rules": repr(rules)}


def _get_last_merged_snapshot(
    bronze: Snapshot, silver: Snapshot, ties_table: StoredTable, rules: MergeRules
) -> Snapshot | None:
    """Return the last Bronze snapshot merged into Silver, or None if a merge cannot resume from it.

    Resuming requires the same rules, an up-to-date ties table, and only appends to Bronze since that snapshot.
    """
    checkpoint = silver.own_mark("caught_up")
    if checkpoint is None or checkpoint["rules"] != repr(rules):
        return None
    if ties_table.current(missing_ok=True).own_mark("silver_version") != silver.version:
        return None
    last_merged = bronze.table.at(checkpoint["bronze_version"])
    return last_merged if last_merged.without(bronze).is_empty else None


def _apply_merge_plan(
    plan: MergePlan, before: Snapshot, feed: StoredTable | None, marks: Marks
) -> Snapshot:
    if not plan.counts.any_change:
        return before.publish(marks=marks)
    rewrite_plan = plan_rewrite(before, plan.spec.keys, plan.affected, plan.inserted)
    outdated_df = rewrite_plan.outdated.read()
    if feed is not None:
        _append_change_feed(feed, plan.changed_rows(outdated_df), before)
        marks = {**marks, "feed": True}
    return rewrite_plan.publish(plan.apply(outdated_df), marks)


def _filter_to_duplicate_keys(
    df: DataFrame, keys_df: DataFrame, key_count: int
) -> DataFrame:
    if key_count == 0:
        return df.limit(0)
    return lookup_join(
        df, broadcast_if_small(keys_df, key_count), keys_df.columns, "left_semi"
    )


def _record_ties(
    ties_table: StoredTable,
    tied_df: DataFrame,
    silver: Snapshot,
    has_rows: bool | None = None,
) -> None:
    """Store the tied rows for this Silver version. If the job fails first, the next merge reads the full history."""
    _overwrite_small_table(
        ties_table, tied_df, {"silver_version": silver.version}, has_rows
    )


def _overwrite_small_table(
    table: StoredTable,
    df: DataFrame,
    marks: Marks | None = None,
    has_rows: bool | None = None,
) -> Snapshot:
    """Overwrite the table with `df`. Pass `has_rows`, if known, to avoid an extra Spark job for the emptiness check."""
    if has_rows is None:
        has_rows = not df.isEmpty()
    return table.emptied().publish(
        table.stage(df, "merge", rebalance=False) if has_rows else None, marks=marks
    )


def _append_change_feed(
    feed: StoredTable, changes_df: DataFrame, silver: Snapshot
) -> None:
    """Publish the changes just before their merge commits, dropping any left by a merge that never committed."""
    before = feed.current(missing_ok=True)
    next_version = silver.version + 1
    last_version = before.marks.get("silver_version", 0)
    uncommitted_files = (
        before.in_partitions([str(last_version)])
        if last_version > silver.marked_at.get("feed", 0)
        else None
    )
    staged = feed.stage(
        changes_df.withColumn("silver_version", F.lit(next_version).cast("bigint")),
        "merge",
    )
    before.publish(
        add=staged, drop=uncommitted_files, marks={"silver_version": next_version}
    )
