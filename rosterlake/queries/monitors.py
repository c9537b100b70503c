"""Streaming monitors over the message log or table changes, each run on all available data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from rosterlake.queries import relations as sql
from rosterlake.sources.datasets import stream_dataset
from rosterlake.storage import allocate_scratch_folder
from rosterlake.streaming.arrivals import HourlyArrivals
from rosterlake.streaming.batches import AVAILABLE_NOW, Monitor
from rosterlake.streaming.city_counts import CityCounts
from rosterlake.streaming.hot_ids import HotIds
from rosterlake.streaming.progress import IngestProgress
from rosterlake.streaming.quarantine import MessageRouter
from rosterlake.streaming.resent import MessageDeduplicator


def _run_available_now[Job: Monitor](
    monitor_cls: type[Job], spark: SparkSession, data_dir: str, dataset: str
) -> Job:
    scratch_dir = allocate_scratch_folder(spark, "monitor")
    monitor = monitor_cls(spark, f"{scratch_dir}/output")
    stream_df = stream_dataset(spark, data_dir, dataset)
    monitor.start(
        stream_df, f"{scratch_dir}/checkpoint", AVAILABLE_NOW
    ).awaitTermination()
    return monitor


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages without a record key and return them with the rejection reason.

    Downstream consumers do not need to handle malformed messages, and the raw bytes are retained
    for repair. The reason is ``null_value``, ``empty``, ``not_object`` or ``no_id``.
    """
    quarantined_df = _run_available_now(
        MessageRouter, spark, data_dir, "user_log"
    ).quarantined()
    value_bytes = length("msg_value").cast("long").alias("value_bytes")
    return quarantined_df.select(
        "log_partition", "log_offset", "log_time", "reason", value_bytes
    )


QUARANTINED_MESSAGES_SQL = f"""
    SELECT log_partition, log_offset, log_time,
           CASE WHEN msg_value IS NULL THEN 'null_value'
                WHEN octet_length(msg_value) = 0 THEN 'empty'
                WHEN record IS NULL THEN 'not_object' ELSE 'no_id' END AS reason,
           octet_length(msg_value) AS value_bytes
    FROM {sql.MESSAGES} WHERE id IS NULL
"""


def ingest_progress_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return message and partition counts per 10-second interval, with a running message total.

    This reflects the load on a consumer using the default trigger. Intervals are based on event
    time (``log_time``), so a late message updates the interval in which it was sent. Counts include
    invalid messages.
    """
    return _run_available_now(
        IngestProgress, spark, data_dir, "user_log"
    ).write_report()


INTERVAL_PROGRESS_SQL = f"""
    SELECT batch_start, row_number() OVER so_far - 1 AS batch_no, message_count, without_id,
           partition_count, (sum(message_count) OVER so_far)::BIGINT AS running_total
    FROM (SELECT time_bucket(INTERVAL 10 SECONDS, log_time) AS batch_start,
                 count(*) AS message_count, count(*) - count(id) AS without_id,
                 count(DISTINCT {sql.PARTITION_PATH}) AS partition_count
          FROM {sql.with_cleaned_places(sql.MESSAGES)} GROUP BY ALL)
    WINDOW so_far AS (ORDER BY batch_start)
"""


def stream_drop_resent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate messages, returning the first occurrence of each with its occurrence count.

    Duplicates come from producer retries and republished files. Messages with identical bytes are
    duplicates, regardless of log partition or the time between them. The earliest sent is kept.
    """
    return (
        _run_available_now(MessageDeduplicator, spark, data_dir, "user_log")
        .read()
        .drop("msg_value")
    )


DEDUPLICATED_MESSAGES_SQL = f"""
    SELECT log_partition, log_offset, log_time, count(*) OVER copies AS copy_count,
           max(log_time) OVER copies AS last_seen
    FROM user_log WHERE msg_value IS NOT NULL
    WINDOW copies AS (PARTITION BY msg_value)
    QUALIFY row_number() OVER (PARTITION BY msg_value ORDER BY {sql.MESSAGE_ORDER_BY}) = 1
"""


def stream_hourly_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages, active users and first-time users per hour and country.

    All counts are exact and grouped by the UTC hour of ``log_time``. A user counts as first-time in
    the hour and country of their earliest message, even if that message arrives last.
    """
    return _run_available_now(HourlyArrivals, spark, data_dir, "user_log").read()


HOURLY_ARRIVALS_SQL = f"""
    SELECT time_bucket(INTERVAL 1 HOUR, log_time) AS hour_start, country,
           count(*) AS message_count, count(DISTINCT id) AS user_count,
           count(*) FILTER (message_no = 1) AS first_time_users
    FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY {sql.MESSAGE_ORDER_BY}) AS message_no
          FROM {sql.KEYED_MESSAGES})
    GROUP BY ALL
"""


def stream_maintain_city_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user counts per city, maintained from the stream of user versions.

    Each user is counted once, at the location of their latest version, whereas the table retains a
    row for every location they have had. ``with_email`` counts users whose latest version has an
    email.
    """
    return _run_available_now(CityCounts, spark, data_dir, "user_versions").read()


CITY_COUNTS_SQL = f"""
    SELECT {sql.PLACE_LIST}, count(*) AS user_count, count(email) AS with_email
    FROM {sql.LATEST_PER_ID} GROUP BY ALL
"""


def approx_hot_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy hitters: ids that each account for roughly 1% or more of all messages.

    These usually indicate a client in a retry loop. The stream maintains one small sketch instead
    of a counter per id, so ``message_estimate`` is approximate. ``total_messages`` is exact.
    """
    return _run_available_now(HotIds, spark, data_dir, "user_log").read()
