"""Deduplicate a change log with at-least-once delivery, so that each change appears exactly once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_changes(changes_df: DataFrame) -> DataFrame:
    """Keep the first delivery of each `change_id`.

    Accepts a streaming or batch DataFrame. A stream keeps every `change_id` in state indefinitely.
    """

    def deduplicate_arrow_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch["change_id"].to_numpy(), return_index=True
            )
            yield batch.take(first_indices)

    if changes_df.isStreaming:
        # Spark does no map-side deduplication on a stream, so one task would receive all duplicates of a change.
        changes_df = changes_df.mapInArrow(deduplicate_arrow_batches, changes_df.schema)
    return changes_df.dropDuplicates(["change_id"])
