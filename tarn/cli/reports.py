"""The command that runs a report on a lake."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from tarn.cli.arguments import (
    CommandContext,
    add_command,
    changes,
    lake,
    make_optional,
    positive,
    source,
    table,
)
from tarn.operators.versions import get_rows_as_of
from tarn.reports import (
    change_log,
    customers,
    estimates,
    history,
    identity,
    loads,
    profiles,
    territories,
)
from tarn.sources.change_log import read_change_log
from tarn.spec import TableSpec
from tarn.storage.lake import LAYERS
from tarn.storage.scratch import Scratch
from tarn.tables import ADDRESS, CUSTOMER, CUSTOMER_ADDRESS, TABLES


@dataclass
class ReportInputs(CommandContext):
    """The inputs available to a report, each opened lazily on access."""

    scratch: Scratch

    def read(self, layer: str, spec: TableSpec | None = None) -> DataFrame:
        spec = spec or self.spec
        if layer == "source":
            return self.source.read(spec)
        return self.lake.layer(layer, spec).read().select(spec.columns)

    def read_all(self, layer: str) -> list[DataFrame]:
        return [self.read(layer, spec) for spec in TABLES]

    @property
    def layers(self) -> dict[str, DataFrame]:
        """The table's Bronze and Silver DataFrames by layer name, plus its source if one is given."""
        layer_names = (
            ("source", *LAYERS) if self.args.source or self.args.database else LAYERS
        )
        return {name: self.read(name) for name in layer_names}

    @property
    def log(self) -> DataFrame:
        return read_change_log(self.spark, self.required("changes"), [self.spec])

    @property
    def tracked(self) -> list[str]:
        return self.args.columns or [
            name for name in self.spec.attributes if name != "rowguid"
        ]


Report = Callable[[ReportInputs], DataFrame]

TABLE_REPORTS: dict[str, Report] = {
    "pending-versions": lambda ctx: loads.pending_versions(
        ctx.read("source"), ctx.read("bronze"), ctx.spec
    ),
    "silent-edits": lambda ctx: loads.silent_edits(
        ctx.read("source"), ctx.read("bronze"), ctx.spec
    ),
    "merge-conflicts": lambda ctx: loads.merge_conflicts(
        ctx.read("bronze"), ctx.read("silver"), ctx.spec
    ),
    "freshness": lambda ctx: loads.freshness(
        ctx.read("bronze"), ctx.read("silver"), ctx.spec
    ),
    "reconciliation": lambda ctx: loads.reconcile(
        ctx.read("source"), ctx.read("silver"), ctx.spec
    ),
    "suspect-changes": lambda ctx: change_log.suspect_changes(
        ctx.read("source"), ctx.log, ctx.spec
    ),
    "schedule-coverage": lambda ctx: change_log.schedule_coverage(
        ctx.read("bronze"), ctx.log, ctx.spec
    ),
    "partition-counts": lambda ctx: profiles.partition_counts(ctx.layers, ctx.spec),
    "key-quality": lambda ctx: profiles.key_quality(ctx.layers, ctx.spec),
    "column-profile": lambda ctx: profiles.column_profile(ctx.read(ctx.args.layer)),
    "hot-keys": lambda ctx: estimates.hot_keys(
        ctx.read(ctx.args.layer), ctx.args.columns or ctx.spec.keys
    ),
    "cardinality": lambda ctx: estimates.history_cardinality(
        ctx.read(ctx.args.layer), ctx.spec
    ),
    "version-lifetimes": lambda ctx: estimates.version_lifetimes(
        ctx.read("bronze"), ctx.spec
    ),
    "daily-volume": lambda ctx: history.daily_volume(ctx.read("bronze"), ctx.spec),
    "as-of": lambda ctx: get_rows_as_of(
        ctx.read("bronze"), ctx.spec, ctx.required("at")
    ),
    "validity-intervals": lambda ctx: history.validity_intervals(
        ctx.read("bronze"), ctx.spec, ctx.tracked
    ),
    "field-changes": lambda ctx: history.field_changes(
        ctx.read("bronze"), ctx.spec, ctx.tracked
    ),
}

CUSTOMER_REPORTS: dict[str, Report] = {
    "customer-dimension": lambda ctx: customers.customer_dimension(
        *ctx.read_all("silver")
    ),
    "customers-by-region": lambda ctx: customers.customers_by_region(
        *ctx.read_all("silver")
    ),
    "orphan-links": lambda ctx: customers.orphan_links(*ctx.read_all("silver")),
    "reused-identifiers": lambda ctx: identity.reused_identifiers(
        ctx.read("source", CUSTOMER)
    ),
    "duplicate-addresses": lambda ctx: identity.duplicate_addresses(
        ctx.read("silver", ADDRESS)
    ),
    "address-groups": lambda ctx: identity.shared_address_groups(
        ctx.read("silver", CUSTOMER_ADDRESS), ctx.scratch
    ),
    "territory-moves": lambda ctx: history.territory_moves(
        ctx.read("bronze", CUSTOMER)
    ),
    "territory-proposals": lambda ctx: territories.propose_territories(
        *ctx.read_all("silver"), ctx.scratch
    ),
    "links-point-in-time": lambda ctx: history.links_point_in_time(
        *ctx.read_all("bronze")
    ),
}

REPORTS = TABLE_REPORTS | CUSTOMER_REPORTS


def report(call: CommandContext) -> None:
    """Show the first rows of a report, or publish the full report under derived/ in the lake."""
    with Scratch(call.spark) as scratch:
        report_df = REPORTS[call.args.name](
            ReportInputs(call.spark, call.args, scratch)
        )
        if call.args.publish:
            print(
                call.lake.publish(
                    call.args.publish, report_df, call.args.partition_by
                ).table.path
            )
        else:
            report_df.show(call.args.rows)


def add_commands(subparsers) -> None:
    parser = add_command(
        subparsers,
        "report",
        report,
        lake,
        make_optional(table),
        make_optional(source),
        make_optional(changes),
    )
    report_help = (
        f"{', '.join(CUSTOMER_REPORTS)}; or, with --table: {', '.join(TABLE_REPORTS)}"
    )
    parser.add_argument(
        "name", choices=list(REPORTS), metavar="REPORT", help=report_help
    )
    parser.add_argument(
        "--layer",
        choices=("source", "bronze", "silver"),
        default="bronze",
        help="what to profile",
    )
    parser.add_argument(
        "--columns",
        nargs="+",
        metavar="COLUMN",
        help="the columns to track or to search for hot keys",
    )
    parser.add_argument(
        "--at",
        nargs="+",
        type=datetime.fromisoformat,
        metavar="TIME",
        help="the moments for as-of",
    )
    parser.add_argument(
        "--rows", type=positive, default=50, help="how many rows to show"
    )
    parser.add_argument(
        "--publish", metavar="NAME", help="replace the derived table of this name"
    )
    parser.add_argument(
        "--partition-by", metavar="COLUMN", help="partition the published table"
    )
