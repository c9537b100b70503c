"""Quarantine messages without a record key before they reach downstream consumers."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rosterlake.schemas import LOG_SCHEMA, STRING, schema_of
from rosterlake.sources.messages import with_rejection_reason
from rosterlake.streaming.batches import DEFAULT_TRIGGER, create_stream_writer

_ROUTED_SCHEMA = StructType([*LOG_SCHEMA, *schema_of(reason=STRING, route=STRING)])


@dataclass(frozen=True)
class MessageRouter:
    """Routes each message, unchanged, to ``route=passed`` or ``route=quarantined`` in ``folder``.

    Both outputs share one file sink, which commits a batch's files atomically. Each message is
    therefore written exactly once, to a single output, with no shuffle.
    """

    spark: SparkSession
    folder: str

    def start(
        self, messages: DataFrame, checkpoint: str, trigger: str = DEFAULT_TRIGGER
    ) -> StreamingQuery:
        """Start the routing query, or resume it from ``checkpoint``."""
        route = when(col("reason").isNull(), "passed").otherwise("quarantined")
        routed_df = with_rejection_reason(messages).withColumn("route", route)
        writer = create_stream_writer(routed_df, checkpoint, trigger).format("parquet")
        return writer.partitionBy("route").start(self.folder)

    def read(self) -> DataFrame:
        """Return the quarantined message count and latest log time for each ``reason``."""
        aggregations = count("*").alias("message_count"), F.max("log_time").alias(
            "last_seen"
        )
        return self.quarantined().groupBy("reason").agg(*aggregations)

    def passed(self) -> DataFrame:
        """Return the messages that have an id."""
        return self._routed_to("passed").drop("reason")

    def quarantined(self) -> DataFrame:
        """Return the quarantined messages with their rejection ``reason``."""
        return self._routed_to("quarantined")

    def _routed_to(self, route: str) -> DataFrame:
        routed_df = self.spark.read.schema(_ROUTED_SCHEMA).parquet(self.folder)
        return routed_df.filter(col("route") == route).drop("route")
