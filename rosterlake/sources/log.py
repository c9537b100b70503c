"""Append-only message logs with a common schema, backed by Kafka or by Parquet segments."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Literal

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from rosterlake import storage
from rosterlake.schemas import LOG_SCHEMA
from rosterlake.session import get_shuffle_partitions
from rosterlake.sources.datasets import append_segment, stream_files

StartingPosition = Literal["earliest", "latest"] | datetime

DEFAULT_TOPIC = "users"

_KAFKA_SCHEME = "kafka://"
_MESSAGES_PER_TASK = 500_000
_CREATE_TIME_TYPE = 0
# monotonically_increasing_id() stores a row's position within its partition in the lower 33 bits.
_POSITION_MASK = 2**33 - 1


@dataclass(frozen=True)
class FolderLog:
    """A message log on the shared file system. Supports only one producer at a time.

    A folder can hold multiple topics with independent offsets. If ``topic`` is not set, reads
    include all topics and writes go to the default topic.
    """

    spark: SparkSession
    path: str
    topic: str | None = None

    def read(self) -> DataFrame:
        """Read the messages currently in the log as a batch DataFrame."""
        reader = self.spark.read.schema(LOG_SCHEMA).option(
            "recursiveFileLookup", "true"
        )
        return self._in_topic(reader.parquet(self.path))

    def stream(
        self, checkpoint: str, start: StartingPosition = "earliest"
    ) -> DataFrame:
        """Stream the log for the consumer that owns ``checkpoint``.

        ``start`` applies only to the consumer's first run, when the starting offsets are saved
        with its checkpoint. A timestamp starts each log partition at its first message at or after
        that time, or at its end if there is none. Missing offsets and files are skipped.
        """
        storage.make_folder(self.spark, self.path)
        segments = stream_files(self.spark, LOG_SCHEMA, self.path, tolerate_loss=True)
        messages = self._in_topic(segments)
        offsets_path = f"{checkpoint}/start-offsets"
        if not storage.exists(self.spark, offsets_path):
            if start == "earliest" or storage.exists(
                self.spark, f"{checkpoint}/metadata"
            ):
                return messages
            storage.create_table(self.start_offsets(start), offsets_path)
        offsets_df = self.spark.read.parquet(offsets_path)
        is_in_range = col("start_offset").isNull() | (
            col("log_offset") >= col("start_offset")
        )
        return (
            messages.join(offsets_df, "log_partition", "left")
            .filter(is_in_range)
            .drop("start_offset")
        )

    def append(self, df: DataFrame, order: Sequence[str]) -> int:
        """Atomically append each ``msg_value`` with a null key and return the message count.

        The messages share one ``log_time``, and ``(log_partition, log_offset)`` follows ``order``,
        which must uniquely identify a row. Rows are range-partitioned and written in parallel.
        """
        num_partitions = get_shuffle_partitions(self.spark)
        base_offset = get(lit(self._next_offsets(num_partitions)), spark_partition_id())
        position = monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
        observation = Observation()
        messages = (
            df.repartitionByRange(num_partitions, *order)
            .sortWithinPartitions(*order)
            .select(
                (base_offset + position).alias("log_offset"),
                spark_partition_id().cast("long").alias("log_partition"),
                lit(self.topic or DEFAULT_TOPIC).alias("topic"),
                lit(None).cast("binary").alias("msg_key"),
                "msg_value",
                current_timestamp().alias("log_time"),
                lit(_CREATE_TIME_TYPE).alias("time_type"),
            )
            .observe(observation, count("*").alias("messages"))
        )
        append_segment(messages, self.path)
        return observation.get["messages"]

    def start_offsets(self, start: StartingPosition) -> DataFrame:
        """Resolve ``start`` to a ``start_offset`` for each ``log_partition``."""
        offset = F.max("log_offset") + 1
        if isinstance(start, datetime):
            eligible_offset = when(col("log_time") >= lit(start), col("log_offset"))
            offset = coalesce(F.min(eligible_offset), offset)
        elif start != "latest":
            raise ValueError(
                f"start must be 'earliest', 'latest' or a time, not {start!r}"
            )
        return self.read().groupBy("log_partition").agg(offset.alias("start_offset"))

    def _in_topic(self, messages: DataFrame) -> DataFrame:
        return (
            messages
            if self.topic is None
            else messages.filter(col("topic") == self.topic)
        )

    def _next_offsets(self, num_partitions: int) -> list[int]:
        end_offsets = {}
        if storage.exists(self.spark, self.path):
            is_target_partition = col("log_partition").between(0, num_partitions - 1)
            end_offsets = dict(
                self.start_offsets("latest").filter(is_target_partition).collect()
            )
        return [end_offsets.get(partition, 0) for partition in range(num_partitions)]


@dataclass(frozen=True)
class KafkaLog:
    """A log backed by a Kafka topic. Requires Spark's ``spark-sql-kafka-0-10`` package."""

    spark: SparkSession
    servers: str
    topic: str = DEFAULT_TOPIC

    def read(self) -> DataFrame:
        """Read the messages currently in the topic as a batch DataFrame."""
        options = self.reader_options("earliest") | self.sizing_options(streaming=False)
        return from_kafka_columns(
            self.spark.read.format("kafka").options(**options).load()
        )

    def stream(
        self, checkpoint: str, start: StartingPosition = "earliest"
    ) -> DataFrame:
        """Stream the topic. Spark itself saves the starting offsets in ``checkpoint``."""
        options = self.reader_options(start) | self.sizing_options(streaming=True)
        return from_kafka_columns(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    def append(self, df: DataFrame, order: Sequence[str]) -> int:
        """Send each ``msg_value`` at least once with a null key and return the message count.

        Each task sends its rows sorted by ``order``; ordering across tasks is not guaranteed.
        """
        observation = Observation()
        messages = df.sortWithinPartitions(*order).select(
            col("msg_value").alias("value")
        )
        writer = messages.observe(
            observation, count("*").alias("messages")
        ).write.format("kafka")
        writer.option("kafka.bootstrap.servers", self.servers).option(
            "topic", self.topic
        ).save()
        return observation.get["messages"]

    def reader_options(self, start: StartingPosition) -> dict[str, str]:
        """Return Kafka source options that read from ``start`` and skip missing offsets."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "failOnDataLoss": "false",
        }
        if isinstance(start, datetime):
            options["startingTimestamp"] = str(round(start.timestamp() * 1_000))
            options["startingOffsetsByTimestampStrategy"] = "latest"
        else:
            options["startingOffsets"] = start
        return options

    def sizing_options(self, streaming: bool) -> dict[str, int]:
        """Return options that cap micro-batch size and use all cores even for one log partition."""
        num_cores = self.spark.sparkContext.defaultParallelism
        options = {
            "minPartitions": num_cores,
            "maxRecordsPerPartition": _MESSAGES_PER_TASK,
        }
        if streaming:
            options["maxOffsetsPerTrigger"] = _MESSAGES_PER_TASK * num_cores
        return options


Log = FolderLog | KafkaLog


def from_kafka_columns(records: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to the log schema."""
    return records.select(
        col("offset").alias("log_offset"),
        col("partition").cast("long").alias("log_partition"),
        "topic",
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        col("timestamp").alias("log_time"),
        col("timestampType").alias("time_type"),
    )


def open_log(spark: SparkSession, address: str, topic: str | None = None) -> Log:
    """Return a Kafka log for ``kafka://host:port[,host:port]``, or a folder log otherwise."""
    if address.startswith(_KAFKA_SCHEME):
        return KafkaLog(
            spark, address.removeprefix(_KAFKA_SCHEME), topic or DEFAULT_TOPIC
        )
    return FolderLog(spark, address, topic)
