"""Deduplicate messages by value, regardless of how often or how late the producer resends them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, xxhash64
from pyspark.sql.streaming import StreamingQuery

from rosterlake.maintenance.compaction import INFREQUENT_POLICY
from rosterlake.schemas import (
    BINARY,
    LONG,
    MESSAGE_ORDER,
    MESSAGE_POSITION,
    TIMESTAMP,
    schema_of,
)
from rosterlake.streaming.batches import DEFAULT_TRIGGER, start_foreach_batch
from rosterlake.table.journal import BatchId
from rosterlake.table.keyed import KeyedTable
from rosterlake.table.layout import TableLayout

# Most values share a prefix, so the hash comes first in the key to short-circuit most comparisons.
_DISTINCT_VALUES_LAYOUT = TableLayout(
    schema_of(
        value_hash=LONG,
        msg_value=BINARY,
        first_copy=MESSAGE_POSITION,
        copy_count=LONG,
        last_seen=TIMESTAMP,
    ),
    record_key=("value_hash", "msg_value"),
    combine={"first_copy": F.min, "copy_count": F.sum, "last_seen": F.max},
)


class MessageDeduplicator:
    """Maintains a table of distinct message values.

    No watermark can bound how late a duplicate arrives, so state is kept in the table instead of a
    state store. Each batch appends its partial aggregates without reading the table.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = KeyedTable(spark, folder, _DISTINCT_VALUES_LAYOUT)

    def start(
        self, messages: DataFrame, checkpoint: str, trigger: str = DEFAULT_TRIGGER
    ) -> StreamingQuery:
        """Start the deduplication query, or resume it from ``checkpoint``. Drops null values."""
        occurrences = messages.filter(col("msg_value").isNotNull()).select(
            xxhash64("msg_value").alias("value_hash"),
            "msg_value",
            struct(*MESSAGE_ORDER).alias("first_copy"),
            lit(1).alias("copy_count"),
            col("log_time").alias("last_seen"),
        )
        return start_foreach_batch(occurrences, self._apply, checkpoint, trigger)

    def read(self) -> DataFrame:
        """Return each value with its earliest log position, ``copy_count`` and ``last_seen``."""
        distinct_values = self._table.snapshot().realtime()
        position_columns = [
            f"first_copy.{name}" for name in ("log_partition", "log_offset", "log_time")
        ]
        return distinct_values.select(
            *position_columns, "copy_count", "last_seen", "msg_value"
        )

    def _apply(self, batch_df: DataFrame, batch: BatchId) -> None:
        self._table.upsert(batch_df, batch=batch)
        INFREQUENT_POLICY.run(self._table)
