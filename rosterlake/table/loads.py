"""Batch jobs that write to the users table. Each commit is atomic."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, current_timestamp, lit, xxhash64

from rosterlake.operators.latest import latest
from rosterlake.schemas import MESSAGE_ORDER, VERSION_ORDER
from rosterlake.sources.lines import parse_lines, get_rejected_lines
from rosterlake.sources.messages import (
    decode_messages,
    get_rejected_messages,
    prepare_valid_records,
)
from rosterlake.table.journal import BatchId, Commit, OffsetRange
from rosterlake.table.keyed import KeyedTable
from rosterlake.table.users import to_table_rows
from rosterlake.table.versions import is_compacted


def import_versions(
    table: KeyedTable, versions: DataFrame, *, global_key: bool = False
) -> Commit | None:
    """Initialize a table with the latest version per key, or per id if ``global_key`` is set."""
    if global_key:
        versions = latest(versions, ["id"], VERSION_ORDER)
    return table.load(to_table_rows(versions))


def import_history(table: KeyedTable, versions: DataFrame, commits: DataFrame) -> None:
    """Initialize a table from a history, reproducing its read-optimized and real-time views.
    Compacted versions become the base, and the rest become pending changes."""
    compacted = is_compacted(commits)
    table.load(to_table_rows(versions.filter(compacted)))
    table.upsert(to_table_rows(versions.filter(~compacted)))


def bulk_load_lines(table: KeyedTable, lines: DataFrame) -> Commit | None:
    """Initialize a table from the last JSON line of each key, quarantining invalid lines."""
    valid_df = prepare_valid_records(parse_lines(lines)).withColumn(
        "ingestion_time", current_timestamp()
    )
    rejected_df = get_rejected_lines(lines)
    return table.load(
        to_table_rows(valid_df), rejects=rejected_df, order_by=("file_name", "line_no")
    )


def upsert_messages(
    table: KeyedTable,
    messages: DataFrame,
    batch: BatchId | None = None,
    offsets: Sequence[OffsetRange] = (),
    *,
    global_key: bool = False,
) -> Commit | None:
    """Decode, clean and upsert messages that have an ``ingestion_time``; quarantine invalid ones.

    Invalid messages are found in a fast second pass, which is cheaper than caching the first.
    """
    valid_df = prepare_valid_records(decode_messages(messages))
    upsert = table.upsert_globally if global_key else table.upsert
    return upsert(
        to_table_rows(valid_df),
        rejects=get_rejected_messages(messages),
        batch=batch,
        offsets=offsets,
    )


def backfill_messages(
    table: KeyedTable,
    messages: DataFrame,
    first_offset: int | None = None,
    last_offset: int | None = None,
    log_partition: int | None = None,
) -> Commit | None:
    """Upsert a bounded log, or an inclusive range of offsets in one or all of its partitions.

    ``ingestion_time`` is set to ``log_time``. The batch ID is derived from a hash of the messages,
    so rerunning on the same input is idempotent: it creates no commit and double-counts nothing.
    """
    if log_partition is not None:
        messages = messages.filter(col("log_partition") == log_partition)
    if first_offset is not None:
        messages = messages.filter(col("log_offset") >= first_offset)
    if last_offset is not None:
        messages = messages.filter(col("log_offset") <= last_offset)
    digest = messages.agg(
        F.hex(bit_xor(xxhash64(*MESSAGE_ORDER, "msg_value")))
    ).first()[0]
    timestamped_df = messages.withColumn("ingestion_time", col("log_time"))
    return upsert_messages(table, timestamped_df, BatchId(f"backfill-{digest}", 0))


def upsert_updates(
    table: KeyedTable, updates: DataFrame, batch: BatchId | None = None
) -> Commit | None:
    """Upsert decoded records by partition and id. Moved users keep a row in the old partition."""
    return table.upsert(
        to_table_rows(prepare_valid_records(updates)),
        rejects=_get_missing_id_rejects(updates),
        batch=batch,
    )


def upsert_updates_globally(
    table: KeyedTable, updates: DataFrame, batch: BatchId | None = None
) -> Commit | None:
    """Upsert decoded records by id only, deleting a moved user's old row in the same commit."""
    valid_df = to_table_rows(prepare_valid_records(updates))
    return table.upsert_globally(
        valid_df, rejects=_get_missing_id_rejects(updates), batch=batch
    )


def _get_missing_id_rejects(updates: DataFrame) -> DataFrame:
    return updates.filter(col("id").isNull()).withColumn("reason", lit("no_id"))
