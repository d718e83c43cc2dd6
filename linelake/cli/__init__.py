"""Command-line interface with one subcommand for each scheduled or manually run job."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from linelake.cli import lake, reports, streams
from linelake.config import CurationConfig
from linelake.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("linelake").setLevel(logging.INFO)
    args.config = (
        CurationConfig.from_file(args.config) if args.config else CurationConfig()
    )
    args.run(
        build_session(
            f"linelake {args.command}", {**args.config.spark, **dict(args.conf)}
        ),
        args,
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="linelake", description="Spark jobs for a sports price feed."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for command in (*lake.COMMANDS, *streams.COMMANDS, *reports.COMMANDS):
        command.configure(
            subparsers.add_parser(
                command.name, help=command.summary, description=command.summary
            )
        )
    return parser
