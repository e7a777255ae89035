"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence

import tarn
from tarn.cli import loads, reports, streams, upkeep
from tarn.cli.arguments import CommandContext
from tarn.errors import LakeError
from tarn.session import build_session


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tarn", description=tarn.__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for module in (loads, upkeep, reports, streams):
        module.add_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tarn").setLevel(logging.INFO)
    try:
        args.job(CommandContext(build_session(f"tarn {args.command}"), args))
    except LakeError as error:
        print(f"tarn: {error}", file=sys.stderr)
        return 1
    return 0
