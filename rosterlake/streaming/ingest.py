"""Ingest a stream of log messages or decoded records into the users table."""

import logging
from collections.abc import Callable
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from rosterlake.maintenance.compaction import PROPORTIONAL_POLICY, MaintenancePolicy
from rosterlake.streaming.batches import (
    AVAILABLE_NOW,
    DEFAULT_TRIGGER,
    start_foreach_batch,
)
from rosterlake.streaming.offsets import get_offset_ranges
from rosterlake.table.journal import BatchId, Commit, CommitConflict
from rosterlake.table.keyed import KeyedTable
from rosterlake.table.loads import upsert_messages, upsert_updates
from rosterlake.table.metastore import publish_views

logger = logging.getLogger(__name__)

FAILURE_POLICIES = ("stop", "skip")


def log_commit(commit: Commit) -> None:
    """Log a batch's row counts, partition count and running total, or its error if it failed."""
    if commit.outcome == "failed":
        logger.error(
            "batch %d: skipped %d rows: %s",
            commit.batch_no,
            commit.rows_in,
            commit.error,
        )
        return
    logger.info(
        "batch %d: %d rows (%d quarantined), %d partitions, %d rows in total",
        commit.batch_no,
        commit.rows_in,
        commit.rows_quarantined,
        commit.partitions_written,
        commit.running_total,
    )


def start_ingest(
    messages: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    *,
    global_key: bool = False,
    on_failure: Literal["stop", "skip"] = "stop",
    upkeep: MaintenancePolicy = PROPORTIONAL_POLICY,
    on_commit: Callable[[Commit], None] = log_commit,
    database: str | None = None,
) -> StreamingQuery:
    """Decode, clean, timestamp and upsert each micro-batch, quarantining messages without an id.

    Each batch is one commit that records its offsets, and is applied once even if Spark replays it.
    If the write fails, the ``stop`` policy fails the query so that a restart retries the batch;
    ``skip`` records the failure in the table history and continues. ``on_commit`` is called for
    both completed and skipped batches.

    With ``global_key``, a user whose partition changes is deleted from the old partition.
    If ``database`` is set, the table's metastore views are refreshed after each batch.
    """
    if on_failure not in FAILURE_POLICIES:
        raise ValueError(
            f"on_failure must be one of {FAILURE_POLICIES}, not {on_failure!r}"
        )

    def ingest_batch(batch_df: DataFrame, batch: BatchId) -> None:
        if not (offsets := get_offset_ranges(batch_df)):
            return
        try:
            commit = upsert_messages(
                table, batch_df, batch, offsets, global_key=global_key
            )
        except CommitConflict:
            raise
        except Exception as error:
            if on_failure == "stop" or _is_stopping(table.spark, batch):
                raise
            commit = table.record_failure(
                batch, f"{type(error).__name__}: {error}", offsets
            )
        if commit:
            on_commit(commit)
        upkeep.run(table)
        if database:
            publish_views(table, database)

    # In a streaming plan, current_timestamp() is the batch timestamp and is stable across replays.
    timestamped_messages = messages.withColumn("ingestion_time", current_timestamp())
    return start_foreach_batch(timestamped_messages, ingest_batch, checkpoint, trigger)


def ingest_available_now(
    messages: DataFrame, table: KeyedTable, checkpoint: str
) -> None:
    """Ingest all currently available messages, then stop."""
    start_ingest(messages, table, checkpoint, AVAILABLE_NOW).awaitTermination()


def start_upserts(
    updates: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    *,
    upkeep: MaintenancePolicy = PROPORTIONAL_POLICY,
) -> StreamingQuery:
    """Upsert a stream of decoded records, resolving conflicts by timestamp, not arrival order."""

    def upsert_batch(batch_df: DataFrame, batch: BatchId) -> None:
        if commit := upsert_updates(table, batch_df, batch):
            log_commit(commit)
        upkeep.run(table)

    return start_foreach_batch(updates, upsert_batch, checkpoint, trigger)


def _is_stopping(spark: SparkSession, batch: BatchId) -> bool:
    """Return whether the query is stopping. A batch cancelled by shutdown must not be skipped."""
    return not any(
        query.id == batch.stream_id and query.isActive for query in spark.streams.active
    )
