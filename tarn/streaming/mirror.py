"""Keep a mirror of a source table in sync by applying its inserts, updates and deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tarn.operators.change_log import get_latest_changes, get_upsert_rows
from tarn.plans.rewrite import replace_rows
from tarn.sources import Source
from tarn.spec import TableSpec
from tarn.storage.lake import Lake
from tarn.streaming.progress import StreamCheckpoint


def start(
    lake: Lake,
    spec: TableSpec,
    extract: Source,
    log: DataFrame,
    progress: StreamCheckpoint,
) -> StreamingQuery:
    """Apply the change log to the mirror table, bootstrapping it from `extract` on the first run.

    For each key, the change with the highest `change_id` is applied. That change is kept in the streaming
    state, so a late or redelivered older change cannot overwrite it.
    """
    mirror = lake.mirror(spec)
    if not mirror.exists():
        mirror.replace(extract.read(spec))

    def apply_batch(latest_changes_df: DataFrame) -> None:
        replace_rows(
            mirror.current(),
            spec.keys,
            removed=latest_changes_df,
            added=get_upsert_rows(latest_changes_df, spec),
        )

    return progress.for_each_stored_batch(get_latest_changes(log, spec), apply_batch)
