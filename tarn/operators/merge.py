"""Upsert the latest version of each key into a current-state target table.

A key's candidates are its valid history rows at its latest version.

    key in target   candidates   result
    no              any number   all are inserted
    yes             one          every target row of the key is updated with its values, including nulls
    yes             several      the update is ambiguous and is rejected; the target rows are unchanged
    yes             none         the target rows are unchanged

`plan_merge` resolves all keys in one aggregation over both tables and keeps only those that actually change,
which are few in a typical run. The plan can then be applied to just the target rows with these keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarn.errors import SchemaError
from tarn.functions.frames import prepend_labels, union_by_name
from tarn.functions.rows import (
    is_distinct_from,
    extract_struct_fields,
    coalesce_to_zero,
)
from tarn.operators.joins import (
    broadcast_if_small,
    key_range_filter,
    lookup_join,
    semi_join,
)
from tarn.operators.versions import row_ordering_key, filter_valid_rows
from tarn.spec import TableSpec
from tarn.storage.scratch import Scratch

# Per-key merge actions. `MATCH` is a no-op: a single candidate that changes no target row.
INSERT = "insert"
UPDATE = "update"
MATCH = "match"
REFUSE = "refuse"
DELETE = "delete"
# Change types for the pre-image and post-image of an updated row.
UPDATE_BEFORE = "update_before"
UPDATE_AFTER = "update_after"


@dataclass(frozen=True)
class MergeRules:
    """Merge options. By default, a single candidate overwrites the target row even if it is older.

    update_columns: the columns to set on update; defaults to all non-key columns. Inserts set all columns.
    only_newer: update a target row only from a strictly later version.
    settle_ties: break ties by taking the greatest candidate instead of rejecting or inserting them all.
    """

    update_columns: Sequence[str] | None = None
    only_newer: bool = False
    settle_ties: bool = False

    def columns_to_update(self, spec: TableSpec) -> list[str]:
        """Return the columns to update, in schema order. Raise `SchemaError` for key or unknown columns."""
        if self.update_columns is None:
            return spec.values
        if not self.update_columns or not set(self.update_columns) <= set(spec.values):
            raise SchemaError(
                f"cannot update {list(self.update_columns)} of {spec.name}; choose from {', '.join(spec.values)}"
            )
        return [name for name in spec.values if name in self.update_columns]


@dataclass(frozen=True)
class MergeCounts:
    """Merge metrics. `matched_rows` counts the target rows with a single candidate, whether or not they change."""

    inserted_rows: int = 0
    matched_rows: int = 0
    altered_keys: int = 0
    deleted_rows: int = 0
    conflict_keys: int = 0
    refused_rows: int = 0

    @property
    def any_change(self) -> bool:
        return self.inserted_rows + self.altered_keys + self.deleted_rows > 0


@dataclass(frozen=True)
class MergePlan:
    """A merge that has been computed but not yet applied.

    `inserted` and `refused` hold candidate rows; `tied` holds the rows of either whose key has several candidates.
    `affected` has one row for each key to update or delete.
    """

    spec: TableSpec
    rules: MergeRules
    inserted: DataFrame
    refused: DataFrame
    tied: DataFrame
    affected: DataFrame
    counts: MergeCounts

    def apply(self, target_df: DataFrame) -> DataFrame:
        """Apply the updates and deletes to `target_df` and append the inserted rows."""
        joined_df = self._compare(target_df, "left").filter(
            ~F.col("_action").eqNullSafe(DELETE)
        )
        return joined_df.select(self._new_row(target_df)).unionByName(
            self.inserted, allowMissingColumns=True
        )

    def changed_rows(self, target_df: DataFrame) -> DataFrame:
        """Return the rows that `apply` inserts, deletes or updates, with their `change_type`."""
        joined_df = self._compare(target_df, "inner")
        pre_image = F.struct(
            F.lit(UPDATE_BEFORE).alias("change_type"), *target_df.columns
        )
        post_image = F.struct(
            F.lit(UPDATE_AFTER).alias("change_type"), *self._new_row(target_df)
        )
        deleted = F.array(pre_image.withField("change_type", F.lit(DELETE)))
        changes = F.when(F.col("_action") == DELETE, deleted).when(
            F.col("_alters"), F.array(pre_image, post_image)
        )
        inserts_df = prepend_labels(self.inserted, change_type=INSERT)
        return joined_df.select(F.inline(changes)).unionByName(
            inserts_df, allowMissingColumns=True
        )

    def _compare(self, target_df: DataFrame, how: str) -> DataFrame:
        target_values = F.struct(*self.rules.columns_to_update(self.spec))
        joined_df = lookup_join(target_df, self.affected, self.spec.keys, how)
        return joined_df.withColumn(
            "_alters",
            _update_changes_row(
                target_values, F.col(self.spec.version), self.spec, self.rules
            ),
        )

    def _new_row(self, target_df: DataFrame) -> list[Column]:
        updated_cols = {
            name: F.when(F.col("_alters"), F.col(f"_offer.{name}"))
            .otherwise(F.col(name))
            .alias(name)
            for name in self.rules.columns_to_update(self.spec)
        }
        return [updated_cols.get(name, F.col(name)) for name in target_df.columns]


def plan_merge(
    target_df: DataFrame,
    history_df: DataFrame,
    spec: TableSpec,
    scratch: Scratch,
    rules: MergeRules = MergeRules(),
    active_keys_df: DataFrame | None = None,
    prior_history_df: DataFrame | None = None,
) -> MergePlan:
    """Plan the merge of `history_df` into `target_df`. The plan reads from `scratch`, which must outlive it.

    If `active_keys_df` is given, keys missing from it are deleted and their candidates are ignored.

    `prior_history_df` is history already merged into `target_df` under the same rules. The merge is
    idempotent, so when it is given, the plan evaluates and covers only the keys in `history_df`.
    """
    history_df = filter_valid_rows(history_df, spec)
    if prior_history_df is not None:
        in_key_range = key_range_filter(history_df, spec.keys[0])
        if active_keys_df is None:
            target_df = semi_join(target_df.filter(in_key_range), history_df, spec.keys)
        matching_prior_df = semi_join(
            filter_valid_rows(prior_history_df, spec).filter(in_key_range),
            history_df,
            spec.keys,
        )
        history_df = scratch.keep(history_df.unionByName(matching_prior_df))

    action, is_tied = F.col("_action"), F.col("_tied")
    is_single_insert = (action == INSERT) & ~is_tied
    is_unresolved_tie = action.isin(INSERT, REFUSE) & is_tied
    actions_df, counts = scratch.keep_and_measure(
        _summarise_keys(target_df, history_df, spec, rules, active_keys_df).select(
            *spec.keys,
            _choose_merge_action(spec, rules).alias("_action"),
            "_offer",
            "_tied",
            "_stored",
        ),
        only=action != MATCH,
        inserted_rows=F.count_if(is_single_insert),
        matched_rows=coalesce_to_zero(
            F.sum(F.when(action.isin(UPDATE, MATCH), F.col("_stored")))
        ),
        altered_keys=F.count_if(action == UPDATE),
        deleted_rows=coalesce_to_zero(
            F.sum(F.when(action == DELETE, F.col("_stored")))
        ),
        conflict_keys=F.count_if(action == REFUSE),
        tied_keys=F.count_if(is_unresolved_tie),
    )
    affected_df = actions_df.filter(action.isin(UPDATE, DELETE)).select(
        *spec.keys, "_action", "_offer"
    )
    candidates_df = actions_df.select(
        *spec.keys, *extract_struct_fields("_offer", spec.values), action, is_tied
    )
    inserted_df = candidates_df.filter(is_single_insert).select(spec.columns)
    rejected_df = tied_df = history_df.limit(0)

    # The aggregation keeps only one candidate per key, so join back to the history to get all tied candidates.
    if tied_key_count := counts.pop("tied_keys"):
        tied_keys_df = candidates_df.filter(is_unresolved_tie).select(
            *spec.identity, (action == REFUSE).alias("_refused")
        )
        tied_df = lookup_join(
            history_df, broadcast_if_small(tied_keys_df, tied_key_count), spec.identity
        ).hint("rebalance")
        is_rejected = F.col("_refused")
        tied_df, tied_counts = scratch.keep_and_measure(
            tied_df, inserted=F.count_if(~is_rejected), refused=F.count_if(is_rejected)
        )
        inserted_df = inserted_df.unionByName(
            tied_df.filter(~is_rejected).select(spec.columns)
        )
        rejected_df = tied_df.filter(is_rejected).select(spec.columns)
        counts.update(
            inserted_rows=counts["inserted_rows"] + tied_counts["inserted"],
            refused_rows=tied_counts["refused"],
        )
    return MergePlan(
        spec,
        rules,
        inserted_df,
        rejected_df,
        tied_df.select(spec.columns),
        affected_df,
        MergeCounts(**counts),
    )


def find_ambiguous_keys(
    target_df: DataFrame, history_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return the keys whose update a default merge rejects, with the candidate version and `stored_rows` count."""
    ambiguous_df = _summarise_keys(
        target_df, filter_valid_rows(history_df, spec), spec, MergeRules()
    ).filter("_tied AND _stored > 0")
    return ambiguous_df.select(
        *spec.keys,
        *extract_struct_fields("_offer", [spec.version]),
        F.col("_stored").alias("stored_rows"),
    )


def _summarise_keys(
    target_df: DataFrame,
    history_df: DataFrame,
    spec: TableSpec,
    rules: MergeRules,
    active_keys_df: DataFrame | None = None,
) -> DataFrame:
    """Aggregate the history and the target into one row per key, with the inputs for choosing a merge action.

    From the history: one candidate at the latest version (`_offer`) and whether there are several (`_tied`). From
    the target: the row count (`_stored`), min and max values (`_least`, `_greatest`) and min version (`_oldest`).

    Partial aggregation reduces each task's rows to one per key before the only shuffle, so hot keys cause no skew.
    """
    version = F.col(spec.version)
    row_id = F.col("_number")
    # A key is tied if and only if the max and min row IDs at its latest version differ. The IDs only need to be
    # unique, so it does not matter that they are non-deterministic and may change when a task is retried.
    candidate = (
        row_ordering_key(spec)
        if rules.settle_ties
        else F.struct(version, row_id, *spec.attributes)
    )
    min_id_sort_key = F.struct(version, (-row_id).alias("_number"))
    history_with_id_df = history_df.withColumn(
        "_number", F.monotonically_increasing_id()
    )
    input_dfs = [
        history_with_id_df.select(
            *spec.keys, candidate.alias("_offer"), min_id_sort_key.alias("_lowest")
        ),
        target_df.select(
            *spec.keys,
            F.struct(*rules.columns_to_update(spec)).alias("_held"),
            version.alias("_since"),
        ),
    ]
    if active_keys_df is not None:
        input_dfs.append(active_keys_df.select(*spec.keys, F.lit(True).alias("_alive")))

    by_key = union_by_name(input_dfs, fill_missing=True).groupBy(*spec.keys)
    latest_candidate = F.max("_offer")
    return by_key.agg(
        (
            F.lit(False)
            if rules.settle_ties
            else latest_candidate["_number"] != -F.max("_lowest")["_number"]
        ).alias("_tied"),
        latest_candidate.dropFields("_number").alias("_offer"),
        F.count("_held").alias("_stored"),
        F.min("_held").alias("_least"),
        F.max("_held").alias("_greatest"),
        F.min("_since").alias("_oldest"),
        (F.lit(True) if active_keys_df is None else F.count("_alive") > 0).alias(
            "_alive"
        ),
    )


def _choose_merge_action(spec: TableSpec, rules: MergeRules) -> Column:
    """Return the merge action for a row of `_summarise_keys`, or null if no action applies."""
    in_target = F.col("_stored") > 0
    # All target rows equal the candidate if and only if their min and max both do.
    changes_min, changes_max = (
        _update_changes_row(F.col(name), F.col("_oldest"), spec, rules)
        for name in ("_least", "_greatest")
    )
    return (
        F.when(~F.col("_alive"), F.when(in_target, DELETE))
        .when(F.col("_offer").isNull(), None)
        .when(~in_target, INSERT)
        .when(F.col("_tied"), REFUSE)
        .when(changes_min | changes_max, UPDATE)
        .otherwise(MATCH)
    )


def _update_changes_row(
    target_values: Column, target_version: Column, spec: TableSpec, rules: MergeRules
) -> Column:
    """Return whether the candidate in `_offer` changes `target_values`, a struct of the columns to update."""
    candidate_version = F.col(f"_offer.{spec.version}")
    is_eligible = (
        candidate_version > target_version
        if rules.only_newer
        else candidate_version.isNotNull()
    )
    return is_eligible & is_distinct_from(
        target_values,
        F.struct(*extract_struct_fields("_offer", rules.columns_to_update(spec))),
    )
