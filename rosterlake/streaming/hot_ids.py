"""Detect hot record keys in the log with a fixed-size frequent-items sketch."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, inline, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from rosterlake.maintenance.compaction import INFREQUENT_POLICY
from rosterlake.schemas import INT, LONG, STRING, schema_of
from rosterlake.sources.messages import decode_messages
from rosterlake.streaming.batches import DEFAULT_TRIGGER, start_foreach_batch
from rosterlake.table.journal import BatchId
from rosterlake.table.keyed import KeyedTable
from rosterlake.table.layout import TableLayout

# A frequent-items sketch with n counters has an error below 4 / n of the message count. This many
# counters per potential hot id keep the error below hot_share / 8.
_COUNTERS_PER_HOT_ID = 32
# Midpoint between hot_share and hot_share / 2, as a fraction of hot_share.
_REPORT_THRESHOLD_RATIO = 0.75
_FREQUENT_ITEM_SCHEMA = schema_of(item=STRING, count=LONG)
# Single-row table, overwritten by every batch.
_SUMMARY_LAYOUT = TableLayout(
    schema_of(
        row_no=INT, leaders=ArrayType(_FREQUENT_ITEM_SCHEMA), total_messages=LONG
    ),
    record_key=("row_no",),
)


class HotIds:
    """Reports every id with at least ``hot_share`` of the messages, and none below half that share.

    The only streaming state is one frequent-items sketch, merged from the per-task sketches.
    """

    def __init__(self, spark: SparkSession, folder: str, hot_share: float = 0.01):
        self.hot_share = hot_share
        self._summary = KeyedTable(spark, folder, _SUMMARY_LAYOUT)

    def start(
        self, messages: DataFrame, checkpoint: str, trigger: str = DEFAULT_TRIGGER
    ) -> StreamingQuery:
        """Start the hot id detection query, or resume it from ``checkpoint``."""
        max_hot_ids = math.ceil(1 / self.hot_share)
        top_k_expr = (
            f"approx_top_k(id, {2 * max_hot_ids}, {_COUNTERS_PER_HOT_ID * max_hot_ids})"
        )
        summary = (
            decode_messages(messages, ["id"])
            .filter(col("id").isNotNull())
            .agg(expr(top_k_expr).alias("leaders"), count("*").alias("total_messages"))
        )
        return start_foreach_batch(
            summary, self._apply, checkpoint, trigger, output_mode="complete"
        )

    def read(self) -> DataFrame:
        """Return hot ids as of the last batch, with ``message_estimate`` and ``total_messages``."""
        top_ids = (
            self._summary.snapshot()
            .realtime()
            .select(inline("leaders"), "total_messages")
        )
        is_hot = col("count") >= _REPORT_THRESHOLD_RATIO * self.hot_share * col(
            "total_messages"
        )
        return top_ids.filter(is_hot).toDF("id", "message_estimate", "total_messages")

    def _apply(self, summary: DataFrame, batch: BatchId) -> None:
        # Write replayed batches too: Spark only advances its state when the batch is computed.
        self._summary.upsert(summary.withColumn("row_no", lit(0)))
        INFREQUENT_POLICY.run(self._summary)
