"""Helpers for processing streaming micro-batches with ``foreachBatch``."""

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rosterlake import storage
from rosterlake.table.journal import BatchId

# A trigger is an interval, or AVAILABLE_NOW to process all available data in batches and stop.
DEFAULT_TRIGGER = "10 seconds"
AVAILABLE_NOW = "available-now"


class Monitor(Protocol):
    """A streaming job that persists its results to a folder that any session can read."""

    def start(
        self, stream: DataFrame, /, checkpoint: str, trigger: str
    ) -> StreamingQuery:
        """Start the query, or resume from ``checkpoint``."""

    def read(self) -> DataFrame:
        """Return the results as of the latest batch."""


def create_stream_writer(
    stream: DataFrame, checkpoint: str, trigger: str
) -> DataStreamWriter:
    """Create a writer for ``stream`` with the given checkpoint location and trigger."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint)
    if trigger == AVAILABLE_NOW:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def start_foreach_batch(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, BatchId], object],
    checkpoint: str,
    trigger: str,
    output_mode: str = "update",
) -> StreamingQuery:
    """Start a query that calls ``batch_handler`` with each micro-batch and its ``BatchId``.

    After a crash, Spark replays the last batch with the same ``BatchId``.
    """

    @cache
    def get_query_id() -> str:
        return json.loads(
            storage.read_text(stream.sparkSession, f"{checkpoint}/metadata")
        )["id"]

    def process_batch(rows: DataFrame, batch_no: int) -> None:
        batch_handler(rows, BatchId(get_query_id(), batch_no))

    writer = create_stream_writer(stream, checkpoint, trigger).outputMode(output_mode)
    return writer.foreachBatch(process_batch).start()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions and unpersist when the context exits."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
