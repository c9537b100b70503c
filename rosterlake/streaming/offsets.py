"""Replay skipped batches and compute consumer lag from the offsets recorded in table commits."""

from collections.abc import Sequence
from dataclasses import astuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    inline,
    length,
    lit,
    when,
)

from rosterlake.sources.datasets import create_local_dataframe
from rosterlake.sources.log import Log
from rosterlake.storage import materialize, materialized
from rosterlake.table.journal import OFFSETS_SCHEMA, BatchId, Commit, OffsetRange
from rosterlake.table.keyed import KeyedTable
from rosterlake.table.loads import upsert_messages


def get_offset_ranges(messages: DataFrame) -> list[OffsetRange]:
    """Return the offset range of ``messages`` in each log partition."""
    aggregations = F.min("log_offset"), F.max("log_offset"), count("*")
    ranges = messages.groupBy("log_partition").agg(*aggregations).collect()
    return [OffsetRange(*row) for row in sorted(ranges)]


def replay_skipped_batches(
    log: Log, table: KeyedTable, *, global_key: bool = False
) -> list[Commit]:
    """Replay each skipped batch in the table history from its exact offset ranges.

    Replays are committed under the original batch id, so no message is counted twice and a second
    call is a no-op. Messages that are no longer in the log are ignored.

    The log is scanned once per batch. Counting, writing and quarantining then each read a
    materialized copy of the batch, so their cost does not grow with the log.
    """
    commits = []
    for failed_commit in map(
        table.journal.read, sorted(table.journal.head().skipped.values())
    ):
        with materialized(
            _filter_by_offset_ranges(log.read(), failed_commit.offsets), "replay"
        ) as messages:
            if commit := _replay_batch(table, failed_commit, messages, global_key):
                commits.append(commit)
    return commits


def compute_consumer_lag(log: Log, table: KeyedTable) -> DataFrame:
    """Return the committed offset and backlog of each log partition, based on completed batches.

    Messages up to ``committed_offset``, which is null before the first batch, count as committed.
    The rest are reported as pending, with their total bytes and oldest timestamp. Neither the log
    nor the table is modified.
    """
    completed_commits = table.journal.history().filter(col("outcome") == "completed")
    ranges = completed_commits.select(inline("offsets")).groupBy("log_partition")
    committed_offsets = materialize(
        ranges.agg(F.max("last_offset").alias("committed_offset")), "positions"
    )
    is_pending = coalesce(col("log_offset") > col("committed_offset"), lit(True))
    pending_bytes = F.sum(when(is_pending, length("msg_value")))
    return (
        log.read()
        .join(committed_offsets, "log_partition", "left")
        .groupBy("log_partition", "committed_offset")
        .agg(
            F.max("log_offset").alias("end_offset"),
            count_if(~is_pending).alias("committed_messages"),
            count_if(is_pending).alias("pending_messages"),
            coalesce(pending_bytes, lit(0)).alias("pending_bytes"),
            F.min(when(is_pending, col("log_time"))).alias("oldest_pending"),
        )
    )


def _replay_batch(
    table: KeyedTable, failed_commit: Commit, messages: DataFrame, global_key: bool
) -> Commit | None:
    offsets = get_offset_ranges(messages)
    batch = BatchId(failed_commit.stream_id, failed_commit.batch_no)
    if sum(offset_range.messages for offset_range in offsets) > failed_commit.rows_in:
        raise ValueError(
            f"other messages lie among those of batch {batch.label}; backfill it"
        )
    timestamped_messages = messages.withColumn("ingestion_time", current_timestamp())
    return upsert_messages(
        table, timestamped_messages, batch, offsets, global_key=global_key
    )


def _filter_by_offset_ranges(
    messages: DataFrame, offsets: Sequence[OffsetRange]
) -> DataFrame:
    ranges = create_local_dataframe(
        messages.sparkSession, OFFSETS_SCHEMA, map(astuple, offsets)
    )
    offset = col("log_offset")
    # The join applies the exact ranges; these bounds only let the scan skip other log segments.
    min_offset = min(offset_range.first_offset for offset_range in offsets)
    max_offset = max(offset_range.last_offset for offset_range in offsets)
    joined_df = messages.filter(offset.between(min_offset, max_offset)).join(
        ranges, "log_partition"
    )
    is_in_range = offset.between(col("first_offset"), col("last_offset"))
    return joined_df.filter(is_in_range).select(*messages.columns)
