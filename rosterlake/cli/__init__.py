"""Command-line interface: ``python -m rosterlake <command> --help``."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rosterlake import storage
from rosterlake.cli import (
    consumer,
    indexes,
    monitors,
    producer,
    queries,
    reader,
    reports,
    upkeep,
)
from rosterlake.cli.options import Command, add_command
from rosterlake.session import build_session

MAX_DISPLAY_ROWS = 20


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands."""
    modules = (producer, consumer, reader, upkeep, indexes, monitors, reports, queries)
    commands = [command for module in modules for command in module.COMMANDS]
    return build_command_parser("rosterlake", "Keep a table of user records.", commands)


def build_command_parser(
    program: str, description: str, commands: Sequence[Command]
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand for each of ``commands``."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    parser.add_argument(
        "--show", type=int, default=MAX_DISPLAY_ROWS, help="rows of a result to print"
    )
    subparsers = parser.add_subparsers(
        dest="command_name", metavar="command", required=True
    )
    for command in commands:
        add_command(subparsers, command)
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a parsed command and print its result."""
    result = args.command(spark, args)
    if isinstance(result, DataFrame):
        result.show(args.show, truncate=False)
    else:
        print("nothing to do" if result is None else result)


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    """Run one command in its own Spark session, then clean up its scratch tables."""
    args = (parser or build_parser()).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rosterlake").setLevel(logging.INFO)
    with build_session(f"rosterlake {args.command_name}") as spark:
        try:
            run(spark, args)
        finally:
            storage.cleanup_scratch_folders(spark)
