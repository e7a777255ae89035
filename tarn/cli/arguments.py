"""Shared CLI arguments and the context that resolves them to lakes, table specs and sources."""

from __future__ import annotations

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tarn.errors import LakeError
from tarn.sources import Source
from tarn.sources.database import DatabaseSource
from tarn.sources.files import FileSource
from tarn.sources.history import read_history
from tarn.spec import TableSpec
from tarn.storage.lake import LAYERS, Lake
from tarn.tables import TABLES

BUILTIN_TABLES = {spec.name: spec for spec in TABLES}
TABLE_HELP = f"{', '.join(BUILTIN_TABLES)}, or a JSON file that describes another table"


@dataclass
class CommandContext:
    """The Spark session and parsed arguments for one command invocation."""

    spark: SparkSession
    args: Namespace

    @property
    def lake(self) -> Lake:
        return Lake(self.spark, self.args.lake, dict(self.args.area))

    @cached_property
    def spec(self) -> TableSpec:
        return _table(self.required("table"))

    @cached_property
    def specs(self) -> list[TableSpec]:
        return [_table(name) for name in self.args.tables]

    @property
    def source(self) -> Source:
        if self.args.database is None:
            return FileSource(self.spark, self.required("source"))
        return DatabaseSource.from_json(
            self.spark, Path(self.args.database).read_text(), self.args.slices
        )

    @property
    def history(self) -> DataFrame | None:
        return (
            read_history(self.spark, self.args.history, self.spec)
            if self.args.history
            else None
        )

    def required(self, option: str) -> Any:
        """Return the value of a conditionally required option, raising `LakeError` if it is not set."""
        value = getattr(self.args, option)
        if value is None:
            raise LakeError(f"this job needs --{option}")
        return value


def add_command(
    subparsers,
    name: str,
    job: Callable[[CommandContext], None],
    *argument_adders: Callable[..., None],
) -> ArgumentParser:
    """Register a subcommand that runs `job`, with the given shared arguments and the job's docstring as help text."""
    parser = subparsers.add_parser(name, help=job.__doc__, description=job.__doc__)
    parser.set_defaults(job=job)
    for add_arguments in argument_adders:
        add_arguments(parser)
    return parser


def lake(parser: ArgumentParser) -> None:
    parser.add_argument("--lake", required=True, help="root folder of the lake")
    parser.add_argument(
        "--area",
        action="append",
        default=[],
        type=_parse_named_path,
        metavar="NAME=FOLDER",
        help="keep an area, such as bronze, silver, conflicts or archive, outside the root",
    )


def table(parser: ArgumentParser, required: bool = True) -> None:
    parser.add_argument("--table", required=required, help=TABLE_HELP)


def tables(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--tables",
        nargs="+",
        default=list(BUILTIN_TABLES),
        help=f"{TABLE_HELP}; by default all three",
    )


def source(parser: ArgumentParser, required: bool = True) -> None:
    source_group = parser.add_mutually_exclusive_group(required=required)
    source_group.add_argument(
        "--source", help="Parquet file or folder; {table} stands for the table's name"
    )
    source_group.add_argument(
        "--database", metavar="FILE", help="JSON file with the JDBC url and options"
    )
    parser.add_argument(
        "--slices",
        type=positive,
        default=8,
        help="read each database table in about this many parts",
    )


def history(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--history",
        help="read this Parquet folder or stored table instead of the lake's Bronze",
    )


def changes(parser: ArgumentParser, required: bool = True) -> None:
    parser.add_argument(
        "--changes",
        required=required,
        help="Parquet file or folder with the source's change log",
    )


def layer(parser: ArgumentParser) -> None:
    parser.add_argument("--layer", choices=LAYERS, required=True)


def make_optional(
    add_arguments: Callable[..., None],
) -> Callable[[ArgumentParser], None]:
    """Wrap an argument helper so its option is only conditionally required; see `CommandContext.required`."""
    return partial(add_arguments, required=False)


def positive(text: str) -> int:
    if int(text) < 1:
        raise ArgumentTypeError("must be at least 1")
    return int(text)


def _parse_named_path(text: str) -> tuple[str, str]:
    name, _, path = text.partition("=")
    if not path:
        raise ArgumentTypeError("expected NAME=FOLDER")
    return name, path


def _table(name: str) -> TableSpec:
    if name in BUILTIN_TABLES:
        return BUILTIN_TABLES[name]
    if not Path(name).is_file():
        raise LakeError(f"unknown table {name}; choose {TABLE_HELP}")
    return TableSpec.from_json(Path(name).read_text())
