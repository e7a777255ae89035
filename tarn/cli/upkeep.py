"""Table maintenance commands."""

from __future__ import annotations

from argparse import ArgumentParser
from datetime import datetime

from tarn.cli.arguments import (
    CommandContext,
    add_command,
    lake,
    layer,
    positive,
    source,
    table,
)
from tarn.plans import compaction, dimension, maintenance, transfer

MEGABYTE = 2**20


def show(call: CommandContext) -> None:
    """Show the row count and first rows of each dataset that the lake stores for a table."""
    for lake_table in call.lake.existing_tables(call.spec):
        snapshot = lake_table.current()
        print(
            f"{lake_table.path}: version {snapshot.version}, {snapshot.read().count()} rows"
        )
        snapshot.read().show(call.args.rows)


def restore(call: CommandContext) -> None:
    """Overwrite a table with the data in an external directory."""
    transfer.restore(
        call.lake, call.args.layer, call.spec, call.args.folder, call.args.format
    )


def export(call: CommandContext) -> None:
    """Export a table to a new directory that other tools can read."""
    transfer.export(
        call.lake, call.args.layer, call.spec, call.args.folder, call.args.format
    )


def compact(call: CommandContext) -> None:
    """Compact a Bronze table into fewer files and remove exact duplicates."""
    compaction.compact(call.lake, call.spec, call.args.max_file_mb * MEGABYTE)


def archive(call: CommandContext) -> None:
    """Archive the Bronze row versions that were superseded as of the cutoff time."""
    maintenance.archive_superseded(call.lake, call.spec, call.args.cutoff)


def repair(call: CommandContext) -> None:
    """Append to Bronze the row versions that exist only in Silver."""
    print(
        f"appended {maintenance.repair_history(call.lake, call.spec).added().read().count()} rows"
    )


def refresh_dimension(call: CommandContext) -> None:
    """Refresh the customer dimension from Silver."""
    print(dimension.refresh(call.lake).table.path)


def purge(call: CommandContext) -> None:
    """Purge customers deleted from the source, including their history and address links."""
    print(
        f"erased {maintenance.purge_deleted_customers(call.lake, call.source).count()} customers"
    )


def upkeep(call: CommandContext) -> None:
    """Archive, purge, load and compact the histories of the three built-in tables."""
    maintenance.run_maintenance(
        call.lake, call.source, call.args.cutoff, call.args.max_file_mb * MEGABYTE
    )


def leftovers(call: CommandContext) -> None:
    """List orphaned data directories that no table references. Nothing is deleted."""
    for lake_table in call.lake.all_tables():
        for orphan_dir in lake_table.leftovers():
            print(orphan_dir)


def _add_external_folder_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("folder")
    parser.add_argument(
        "--format", default="parquet", help="the folder's format, if not Parquet"
    )


def _add_file_size_argument(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--max-file-mb",
        type=positive,
        default=compaction.DEFAULT_FILE_BYTES // MEGABYTE,
    )


def _add_cutoff_argument(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--cutoff", required=True, type=datetime.fromisoformat, metavar="TIME"
    )


def add_commands(subparsers) -> None:
    add_command(subparsers, "show", show, lake, table).add_argument(
        "--rows", type=positive, default=5
    )

    add_command(subparsers, "compact", compact, lake, table, _add_file_size_argument)
    add_command(subparsers, "archive", archive, lake, table, _add_cutoff_argument)
    add_command(
        subparsers,
        "upkeep",
        upkeep,
        lake,
        source,
        _add_cutoff_argument,
        _add_file_size_argument,
    )
    add_command(
        subparsers,
        "restore",
        restore,
        lake,
        table,
        layer,
        _add_external_folder_arguments,
    )
    add_command(
        subparsers, "export", export, lake, table, layer, _add_external_folder_arguments
    )
    add_command(subparsers, "repair", repair, lake, table)
    add_command(subparsers, "dimension", refresh_dimension, lake)
    add_command(subparsers, "purge", purge, lake, source)
    add_command(subparsers, "leftovers", leftovers, lake)
