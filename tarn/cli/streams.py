"""Commands that start a streaming query and wait for it to terminate."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tarn.cli.arguments import (
    CommandContext,
    add_command,
    changes,
    history,
    lake,
    positive,
    source,
    table,
    tables,
)
from tarn.sources.change_log import stream_change_log
from tarn.spec import TableSpec
from tarn.streaming import bronze_append, change_counts, mirror, signups, silver_upsert
from tarn.streaming.progress import StreamCheckpoint
from tarn.tables import TABLES


def stream_bronze(call: CommandContext) -> None:
    """Append the change stream's inserts and updates to the Bronze tables."""
    bronze_append.start(
        call.lake,
        _read_change_stream(call, call.specs),
        _build_stream_progress(call),
        call.specs,
    ).awaitTermination()


def stream_silver(call: CommandContext) -> None:
    """Upsert new Bronze row versions into Silver, keeping one current row per key."""
    if call.args.history:
        silver_upsert.follow_folder(
            call.lake, call.spec, call.args.history, _build_stream_progress(call)
        ).awaitTermination()
    else:
        silver_upsert.start_upsert_from_bronze(
            call.lake, call.spec, _build_stream_progress(call)
        ).awaitTermination()


def stream_mirror(call: CommandContext) -> None:
    """Replicate a source table by applying its inserts, updates and deletes."""
    mirror.start(
        call.lake,
        call.spec,
        call.source,
        _read_change_stream(call, [call.spec]),
        _build_stream_progress(call),
    ).awaitTermination()


def stream_counts(call: CommandContext) -> None:
    """Maintain hourly counts of change events in derived/change_counts."""
    change_counts.start(
        call.lake, _read_change_stream(call), _build_stream_progress(call)
    ).awaitTermination()


def stream_signups(call: CommandContext) -> None:
    """Append each completed sign-up to a Parquet directory."""
    signups.start(
        _read_change_stream(call),
        call.args.output,
        _build_stream_progress(call),
        call.args.salts,
    ).awaitTermination()


def _read_change_stream(
    call: CommandContext, specs: Sequence[TableSpec] = TABLES
) -> DataFrame:
    return stream_change_log(call.spark, call.args.changes, specs)


def _build_stream_progress(call: CommandContext) -> StreamCheckpoint:
    return StreamCheckpoint(call.args.checkpoint, call.args.every)


def _add_streaming_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--checkpoint",
        required=True,
        help="folder for this stream's progress and state",
    )
    parser.add_argument(
        "--every",
        help="keep running at this interval, as in '5 minutes'; else stop when caught up",
    )


def add_commands(subparsers) -> None:
    add_command(
        subparsers,
        "stream-bronze",
        stream_bronze,
        lake,
        tables,
        changes,
        _add_streaming_arguments,
    )
    add_command(
        subparsers,
        "stream-silver",
        stream_silver,
        lake,
        table,
        history,
        _add_streaming_arguments,
    )
    add_command(
        subparsers,
        "stream-mirror",
        stream_mirror,
        lake,
        table,
        source,
        changes,
        _add_streaming_arguments,
    )
    add_command(
        subparsers,
        "stream-counts",
        stream_counts,
        lake,
        changes,
        _add_streaming_arguments,
    )
    parser = add_command(
        subparsers, "stream-signups", stream_signups, changes, _add_streaming_arguments
    )
    parser.add_argument("--output", required=True, help="folder for the sign-ups")
    parser.add_argument(
        "--salts",
        type=positive,
        default=signups.NUM_SALTS,
        help="tasks that share the links of one id",
    )
