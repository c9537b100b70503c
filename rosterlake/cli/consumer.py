"""Commands that ingest records into the users table."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from rosterlake.cli.options import (
    CHECKPOINT,
    JSONL_INPUT,
    LOG,
    START,
    TABLE,
    TOPIC,
    TRIGGER,
    UPDATES,
    open_existing_table,
    option,
)
from rosterlake.maintenance.compaction import (
    EVERY_SECOND_COMMIT_POLICY,
    PROPORTIONAL_POLICY,
)
from rosterlake.schemas import COMMIT_SCHEMA, UPDATE_SCHEMA, VERSION_SCHEMA
from rosterlake.sources.datasets import read_parquet_with_schema
from rosterlake.sources.lines import read_lines
from rosterlake.sources.log import open_log
from rosterlake.streaming.ingest import FAILURE_POLICIES, start_ingest
from rosterlake.streaming.offsets import compute_consumer_lag, replay_skipped_batches
from rosterlake.table import loads
from rosterlake.table.journal import Commit
from rosterlake.table.users import open_users_table

_MAINTENANCE_POLICIES = {
    "every-second-commit": EVERY_SECOND_COMMIT_POLICY,
    "in-proportion": PROPORTIONAL_POLICY,
}
_GLOBAL_KEY = option(
    "--global-key", "a user who moves leaves the old place", action="store_true"
)


@LOG
@TOPIC
@TABLE
@CHECKPOINT
@TRIGGER
@START
@_GLOBAL_KEY
@option(
    "--on-failure",
    "what to do when a write fails",
    choices=FAILURE_POLICIES,
    default="stop",
)
@option(
    "--compact",
    "when to compact",
    choices=_MAINTENANCE_POLICIES,
    default="in-proportion",
)
@option(
    "--database",
    "metastore database in which to keep the views up to date",
    default=None,
)
def ingest(spark: SparkSession, args: Namespace) -> Commit:
    """Stream a log into the users table."""
    table = open_users_table(spark, args.table)
    query = start_ingest(
        open_log(spark, args.log, args.topic).stream(args.checkpoint, args.start),
        table,
        args.checkpoint,
        args.trigger,
        global_key=args.global_key,
        on_failure=args.on_failure,
        upkeep=_MAINTENANCE_POLICIES[args.compact],
        database=args.database,
    )
    query.awaitTermination()
    return table.journal.head()


@LOG
@TOPIC
@TABLE
@option("--first-offset", "skip lower offsets", type=int, default=None)
@option("--last-offset", "skip higher offsets", type=int, default=None)
@option("--log-partition", "skip the log's other partitions", type=int, default=None)
def backfill(spark: SparkSession, args: Namespace) -> Commit | None:
    """Merge a log, or a range of its offsets, into the users table as one batch."""
    table = open_users_table(spark, args.table)
    messages = open_log(spark, args.log, args.topic).read()
    offset_range = args.first_offset, args.last_offset, args.log_partition
    return loads.backfill_messages(table, messages, *offset_range)


@LOG
@TOPIC
@TABLE
@_GLOBAL_KEY
def replay(spark: SparkSession, args: Namespace) -> str | None:
    """Replay batches skipped during ingestion, using their recorded offsets."""
    log = open_log(spark, args.log, args.topic)
    table = open_existing_table(spark, args)
    return (
        "\n".join(
            map(str, replay_skipped_batches(log, table, global_key=args.global_key))
        )
        or None
    )


@LOG
@TOPIC
@TABLE
def lag(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the table's consumer lag for each log partition."""
    log = open_log(spark, args.log, args.topic)
    table = open_existing_table(spark, args)
    return compute_consumer_lag(log, table).orderBy("log_partition")


@JSONL_INPUT
@TABLE
def bulk_load(spark: SparkSession, args: Namespace) -> Commit | None:
    """Initialize a users table directly from JSON Lines files."""
    return loads.bulk_load_lines(
        open_users_table(spark, args.table), read_lines(spark, args.input)
    )


@UPDATES
@TABLE
@_GLOBAL_KEY
def upsert(spark: SparkSession, args: Namespace) -> Commit | None:
    """Upsert a batch of decoded records."""
    upsert_fn = (
        loads.upsert_updates_globally if args.global_key else loads.upsert_updates
    )
    return upsert_fn(
        open_users_table(spark, args.table),
        read_parquet_with_schema(spark, UPDATE_SCHEMA, args.updates),
    )


@option("--versions", "Parquet table of all rows that the other table committed")
@option("--commits", "Parquet table of its commits")
@TABLE
def migrate(spark: SparkSession, args: Namespace) -> Commit:
    """Initialize a users table from another table's exported history, preserving both views."""
    table = open_users_table(spark, args.table)
    versions = read_parquet_with_schema(spark, VERSION_SCHEMA, args.versions)
    loads.import_history(
        table, versions, read_parquet_with_schema(spark, COMMIT_SCHEMA, args.commits)
    )
    return table.journal.head()


COMMANDS = (ingest, backfill, replay, lag, bulk_load, upsert, migrate)
