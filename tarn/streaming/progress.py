"""Start streaming queries that can resume from a checkpoint."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tarn.storage.scratch import Scratch


@dataclass(frozen=True)
class StreamCheckpoint:
    """Checkpoint location and trigger interval for one streaming query.

    `every` is a processing-time interval such as "5 minutes". Without it, the query processes all
    available data and then stops.
    """

    checkpoint: str
    every: str | None = None

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start the query, resuming from the checkpoint if one exists."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def for_each_batch(
        self, stream_df: DataFrame, handler: Callable[[DataFrame], object]
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch of new or updated rows to `handler`."""
        return self.start(
            stream_df.writeStream.outputMode("update").foreachBatch(
                lambda batch_df, _: handler(batch_df)
            )
        )

    def for_each_stored_batch(
        self, stream_df: DataFrame, handler: Callable[[DataFrame], object]
    ) -> StreamingQuery:
        """Like `for_each_batch`, but materialize each micro-batch for a handler that reads it several times.

        Materializing avoids recomputing the batch. It also detaches the batch from the query's own session,
        where adaptive query execution is disabled if the query is stateful.
        """

        def materialize_and_handle(batch_df: DataFrame) -> None:
            with Scratch(stream_df.sparkSession) as scratch:
                handler(scratch.keep(batch_df))

        return self.for_each_batch(stream_df, materialize_and_handle)
