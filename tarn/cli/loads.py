"""Commands that load Bronze and Silver."""

from __future__ import annotations

from argparse import ArgumentParser, BooleanOptionalAction
from dataclasses import replace
from datetime import datetime

from tarn.cli.arguments import (
    CommandContext,
    add_command,
    changes,
    history,
    lake,
    layer,
    make_optional,
    positive,
    source,
    table,
    tables,
)
from tarn.errors import LakeError, PartialFailureError
from tarn.functions.frames import prepend_labels, union_by_name
from tarn.operators.merge import MergeRules
from tarn.plans import bronze, imports, order_facts, replay, runs, silver
from tarn.reports.outcomes import run_summary
from tarn.sources.change_log import read_change_log
from tarn.sources.frames import FrameSource
from tarn.storage.lake import LAYERS
from tarn.storage.scratch import Scratch

RUN_TYPES = {
    "cold-start": runs.cold_start,
    "incremental": runs.incremental_run,
    "full": runs.full_reload,
}


def bronze_full(call: CommandContext) -> None:
    """Overwrite a Bronze table with a full load from its source."""
    if call.args.validate:
        bronze.load_validated(call.lake, call.spec, call.source)
    else:
        bronze.load_full(call.lake, call.spec, call.source, call.args.max_rows)


def bronze_incremental(call: CommandContext) -> None:
    """Append the source rows that are not yet in Bronze."""
    keep_added_columns = call.args.keep_added_columns
    if call.args.watermark:
        snapshot = bronze.load_after_watermark(
            call.lake, call.spec, call.source, keep_added_columns
        )
    else:
        snapshot = bronze.load_incremental(
            call.lake, call.spec, call.source, call.args.match, keep_added_columns
        )
    print(f"appended {snapshot.added().read().count()} rows")


def silver_full(call: CommandContext) -> None:
    """Rebuild a Silver table from its history."""
    silver.load_full(call.lake, call.spec, call.history, call.args.settle_ties)


def silver_incremental(call: CommandContext) -> None:
    """Merge the latest row versions from a table's history into Silver."""
    args = call.args
    rules = MergeRules(args.update_columns, args.only_newer, args.settle_ties)
    source_df = call.source.read(call.spec) if args.delete_missing else None
    merged = silver.load_incremental(
        call.lake,
        call.spec,
        call.history,
        rules,
        living=source_df,
        **_merge_options(call),
    )
    print(
        ", ".join(
            f"{count} {name.replace('_', ' ')}"
            for name, count in vars(silver.get_merge_counts(merged)).items()
        )
    )


def load(call: CommandContext) -> None:
    """Run a single load with default options for the given layer and mode."""
    data_source = call.source if call.args.layer == "bronze" else None
    runs.LoadRun(
        call.lake,
        data_source,
        [runs.TableLoad(call.spec, call.args.layer, call.args.mode)],
    ).execute()


def run(call: CommandContext) -> None:
    """Load several tables, first into Bronze and then into Silver."""
    args = call.args
    loads = RUN_TYPES[call.args.kind](call.specs)
    if args.summary and args.kind == "full":
        raise LakeError(
            "--summary describes incremental loads, and a full reload has none"
        )
    load_run = runs.LoadRun(
        call.lake, call.source, loads, args.run_id, **_merge_options(call)
    )
    if not args.summary:
        load_run.execute(args.tables_at_once)
        return
    # Materialise the extracts so the summary counts exactly the rows that the run read.
    # Disable `new_only` so matches are counted across all keys.
    with Scratch(call.spark) as scratch:
        extracts = {
            spec.name: scratch.keep(call.source.read(spec)) for spec in call.specs
        }
        snapshots = replace(
            load_run, source=FrameSource(extracts), new_only=False
        ).execute(args.tables_at_once)
        summaries = {
            spec.name: run_summary(extracts[spec.name], snapshots, spec)
            for spec in call.specs
        }
        union_by_name(
            prepend_labels(df, source_table=name) for name, df in summaries.items()
        ).show(len(summaries), truncate=False)


def merge_histories(call: CommandContext) -> None:
    """Merge several tables into Silver from external history directories, rejecting any with missing columns."""
    history_paths = {
        spec.name: call.args.folder.replace("{table}", spec.name) for spec in call.specs
    }
    silver.merge_histories(call.lake, call.specs, history_paths)


def import_tables(call: CommandContext) -> None:
    """Import source tables that have no table spec into Bronze, and show their column profiles."""
    imported, failures = imports.import_tables(
        call.lake, call.source, call.args.names, call.args.tables_at_once
    )
    if imported:
        imports.profile_columns(imported).show(
            sum(len(table.schema) for table in imported.values()), truncate=False
        )
    if failures:
        raise PartialFailureError(failures)


def load_order_facts(call: CommandContext) -> None:
    """Publish the order lines of a sales database with their customer, part and supplier dimensions."""
    print(order_facts.load(call.lake, call.source).facts.table.path)


def backfill(call: CommandContext) -> None:
    """Backfill missed Bronze loads from an earlier extract and the change log."""
    change_log_df = read_change_log(call.spark, call.args.changes, [call.spec])
    appended_df = replay.backfill(
        call.lake, call.spec, call.source, change_log_df, call.args.at
    )
    appended_df.groupBy("load_time").count().orderBy("load_time").show(
        len(call.args.at)
    )


def rehearse(call: CommandContext) -> None:
    """Simulate an incremental run: load an empty lake, replay the logged inserts, load again and count new rows."""
    change_log_df = read_change_log(call.spark, call.args.changes, call.specs)
    added_by_table = replay.simulate_incremental_inserts(
        call.lake, call.source, change_log_df, call.specs
    )
    counts_df = union_by_name(
        prepend_labels(df.groupBy("layer").count(), source_table=name)
        for name, df in added_by_table.items()
    )
    counts_df.show(len(LAYERS) * len(added_by_table))


def preview(call: CommandContext) -> None:
    """Show the first rows of a source table."""
    call.source.read_first(call.spec, call.args.rows).show(
        call.args.rows, truncate=False
    )


def _add_tie_break_argument(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--settle-ties",
        action="store_true",
        help="of tied newest rows, take only the greatest",
    )


def _add_merge_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--strict",
        action="store_true",
        help="fail, leaving Silver as it is, if an update is refused",
    )
    parser.add_argument(
        "--feed", action="store_true", help="append the changed rows to the change feed"
    )
    parser.add_argument(
        "--new-only",
        action=BooleanOptionalAction,
        default=True,
        help="look only at keys with a version not yet merged",
    )


def _merge_options(call: CommandContext) -> dict[str, bool]:
    return {
        "strict": call.args.strict,
        "feed": call.args.feed,
        "new_only": call.args.new_only,
    }


def add_commands(subparsers) -> None:
    mode_group = add_command(
        subparsers, "bronze-full", bronze_full, lake, table, source
    ).add_mutually_exclusive_group()
    mode_group.add_argument(
        "--max-rows", type=positive, help="trial load: take only this many rows"
    )
    mode_group.add_argument(
        "--validate", action="store_true", help="send unsound rows to the quarantine"
    )

    parser = add_command(
        subparsers, "bronze-incremental", bronze_incremental, lake, table, source
    )
    parser.add_argument(
        "--keep-added-columns",
        action="store_true",
        help="store undeclared source columns too",
    )
    mode_group = parser.add_mutually_exclusive_group()
    match_modes = [mode.value for mode in bronze.MatchMode]
    mode_group.add_argument(
        "--match",
        choices=match_modes,
        default=match_modes[0],
        help="when a row counts as already stored",
    )
    mode_group.add_argument(
        "--watermark",
        action="store_true",
        help="take only rows newer than everything stored",
    )

    add_command(
        subparsers,
        "silver-full",
        silver_full,
        lake,
        table,
        history,
        _add_tie_break_argument,
    )

    argument_adders = (
        lake,
        table,
        history,
        make_optional(source),
        _add_tie_break_argument,
        _add_merge_arguments,
    )
    parser = add_command(
        subparsers, "silver-incremental", silver_incremental, *argument_adders
    )
    parser.add_argument(
        "--only-newer",
        action="store_true",
        help="update a row only from a later version",
    )
    parser.add_argument(
        "--update-columns",
        nargs="+",
        metavar="COLUMN",
        help="update only these columns",
    )
    parser.add_argument(
        "--delete-missing",
        action="store_true",
        help="delete the keys that the source lacks",
    )

    parser = add_command(
        subparsers, "load", load, lake, table, make_optional(source), layer
    )
    parser.add_argument("--mode", choices=runs.MODES, required=True)

    parser = add_command(
        subparsers, "run", run, lake, tables, source, _add_merge_arguments
    )
    parser.add_argument("kind", choices=list(RUN_TYPES))
    parser.add_argument(
        "--run-id", help="start again under the same id to finish a stopped run"
    )
    parser.add_argument("--tables-at-once", type=positive, default=1)
    parser.add_argument(
        "--summary",
        action="store_true",
        help="show the rows read, appended, merged and refused",
    )

    parser = add_command(subparsers, "backfill", backfill, lake, table, source, changes)
    parser.add_argument(
        "--at", nargs="+", required=True, type=datetime.fromisoformat, metavar="TIME"
    )

    parser = add_command(subparsers, "merge-histories", merge_histories, lake, tables)
    parser.add_argument("folder", help="{table} stands for the table's name")

    parser = add_command(subparsers, "import", import_tables, lake, source)
    parser.add_argument("names", nargs="+", metavar="TABLE")
    parser.add_argument("--tables-at-once", type=positive, default=1)

    add_command(subparsers, "order-facts", load_order_facts, lake, source)
    add_command(subparsers, "rehearse", rehearse, lake, tables, source, changes)
    add_command(subparsers, "preview", preview, table, source).add_argument(
        "--rows", type=positive, default=5
    )
