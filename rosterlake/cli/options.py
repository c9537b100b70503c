"""Command registration helpers and shared CLI options."""

from argparse import Namespace
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from rosterlake.sources.log import DEFAULT_TOPIC, StartingPosition
from rosterlake.sources.outputs import replace_table
from rosterlake.streaming.batches import AVAILABLE_NOW, DEFAULT_TRIGGER
from rosterlake.table.keyed import KeyedTable
from rosterlake.table.users import open_users_table

Command = Callable[[SparkSession, Namespace], object]


def option(flag: str, text: str, **kwargs) -> Callable[[Command], Command]:
    """Return a decorator that adds a CLI argument, required unless it has a ``default`` or ``action``."""
    if flag.startswith("--"):
        kwargs["required"] = not {"default", "action"} & kwargs.keys()
    if kwargs.get("default") not in (None, ()):
        text += " (default: %(default)s)"

    def decorator(command: Command) -> Command:
        command.options = [(flag, text, kwargs), *getattr(command, "options", [])]
        return command

    return decorator


def add_command(subparsers, command: Command) -> None:
    """Register a subcommand named after the function, using its docstring as help text."""
    name = command.__name__.replace("_", "-")
    parser = subparsers.add_parser(
        name, help=command.__doc__, description=command.__doc__
    )
    for flag, text, kwargs in getattr(command, "options", []):
        parser.add_argument(flag, help=text, **kwargs)
    parser.set_defaults(command=command)


def moment(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def start(text: str) -> StartingPosition:
    """Parse a new consumer's starting position: ``earliest``, ``latest`` or a timestamp."""
    return text if text in ("earliest", "latest") else moment(text)


def open_existing_table(spark: SparkSession, args: Namespace) -> KeyedTable:
    """Open the table at :data:`TABLE`. A mistyped path raises instead of reading as an empty table."""
    return open_users_table(spark, args.table, must_exist=True)


def save_if_requested(df: DataFrame, args: Namespace) -> DataFrame:
    """If :data:`OPTIONAL_OUTPUT` is set, write ``df`` there and read it back; otherwise return ``df``."""
    return replace_table(df, args.output) if args.output else df


TABLE = option("--table", "folder of the users table")
OUTPUT = option("--output", "folder to write to")
LOG = option("--log", "folder of the log, or kafka://host:port")
TOPIC = option(
    "--topic", f"if not {DEFAULT_TOPIC}, or all when reading a folder", default=None
)
JSONL_INPUT = option("--input", "JSON-lines file, folder or glob")
UPDATES = option("--updates", "Parquet table of decoded records")
CHECKPOINT = option("--checkpoint", "folder in which the stream keeps its progress")
TRIGGER = option(
    "--trigger", f"an interval, or {AVAILABLE_NOW}", default=DEFAULT_TRIGGER
)
START = option(
    "--start", "first start: earliest, latest or a time", type=start, default="latest"
)
OPTIONAL_OUTPUT = option("--output", "folder in which to save all rows", default=None)
