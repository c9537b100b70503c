"""Batch queries over the message log."""

from pyspark.sql import DataFrame, SparkSession

from rosterlake.queries import relations as sql
from rosterlake.reports import audits, log_health
from rosterlake.schemas import USER_FIELDS
from rosterlake.sources.datasets import read_dataset
from rosterlake.sources.messages import decode_messages


def decode_user_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every message with the user schema, returning null fields for malformed messages.

    This is the consumer's input before any cleaning. ``is_object`` distinguishes a record with
    missing fields from a value that is not a JSON object. Text after the closing brace is ignored.
    """
    decoded = decode_messages(read_dataset(spark, data_dir, "user_log"))
    return decoded.select("log_partition", "log_offset", "is_object", *USER_FIELDS)


DECODED_MESSAGES_SQL = f"""
    SELECT log_partition, log_offset, record IS NOT NULL AS is_object, {sql.FIELDS}
    FROM {sql.MESSAGES}
"""


def log_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges, which the consumer silently skips.

    Returns one row per gap between consecutive messages in a log partition. The timestamps on
    either side of the gap indicate roughly when the missing messages were sent.
    """
    return log_health.offset_gaps(read_dataset(spark, data_dir, "user_log"))


OFFSET_GAPS_SQL = """
    SELECT log_partition, lag(log_offset) OVER appended + 1 AS first_missing,
           log_offset - 1 AS last_missing, last_missing - first_missing + 1 AS missing_count,
           lag(log_time) OVER appended AS time_before, log_time AS time_after
    FROM user_log
    WINDOW appended AS (PARTITION BY log_partition ORDER BY log_offset)
    QUALIFY missing_count > 0
"""


def log_lateness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lateness of out-of-order messages, to help choose a watermark delay.

    Lateness is how far a message lags the maximum ``log_time`` at lower offsets in its log
    partition. Returns one row per log partition and lateness band.
    """
    return log_health.lateness_bands(read_dataset(spark, data_dir, "user_log"))


LATENESS_BANDS_SQL = """
    SELECT log_partition,
           CASE WHEN lateness = 0 THEN 'on_time' WHEN lateness <= 10000 THEN 'within_10s'
                WHEN lateness <= 600000 THEN 'within_10m'
                WHEN lateness <= 3600000 THEN 'within_1h' ELSE 'later' END AS band,
           count(*) AS message_count, max(lateness) AS max_lateness_ms
    FROM (SELECT log_partition,
                 (epoch_us(max(log_time) OVER (PARTITION BY log_partition ORDER BY log_offset))
                  - epoch_us(log_time)) // 1000 AS lateness
          FROM user_log)
    GROUP BY ALL
"""


def approx_message_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily message size percentiles, to size batches and detect oversized records.

    Each UTC day has one row each for p50, p90, p99 and p99.9, expressed in per mille. Every
    estimate is an observed size, with a rank error of at most 0.01% of the day's message count.
    """
    return log_health.size_percentiles(read_dataset(spark, data_dir, "user_log"))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report JSON fields and types per day, including those that decoding drops or casts to string.

    A field with ``in_schema`` false or a non-string type indicates a producer change, and
    ``first_seen`` shows when. Only top-level fields are counted; duplicate keys use the last value.
    """
    return log_health.field_types(read_dataset(spark, data_dir, "user_log"))


FIELD_TYPES_SQL = f"""
    WITH members AS (
        SELECT log_partition, log_offset, log_time, unnest(json_keys(record)) AS field_name,
               lower(unnest(json_type(record, '$.*'))) AS kind,
               unnest(range(len(json_keys(record)))) AS member_no
        FROM {sql.MESSAGES})
    SELECT timezone('UTC', log_time)::DATE AS log_day, field_name,
           CASE WHEN kind = 'varchar' THEN 'string'
                WHEN kind IN ('boolean', 'null', 'object', 'array') THEN kind
                ELSE 'number' END AS json_type,
           field_name IN {USER_FIELDS} AS in_schema,
           count(*) AS message_count, min(log_time) AS first_seen
    FROM {sql.latest_per_key("members", "log_partition, log_offset, field_name", "member_no")}
    GROUP BY ALL
"""


def find_lost_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the log with the table to find records the consumer needs to replay.

    A key's latest message is reported as ``missing`` if the key is not in the table, and as
    ``outdated`` if the stored row is both older and different. Up-to-date keys are omitted.
    """
    messages = read_dataset(spark, data_dir, "user_log")
    return audits.find_missing_or_stale_records(
        messages, read_dataset(spark, data_dir, "user_versions")
    )


MISSING_OR_STALE_RECORDS_SQL = f"""
    SELECT {sql.KEY}, if(version_id IS NULL, 'missing', 'outdated') AS problem,
           log_partition, log_offset, log_time, version_id
    FROM (SELECT *, to_json([{sql.FIELDS}]) AS sent FROM {sql.LATEST_MESSAGES})
    LEFT JOIN (SELECT *, to_json([{sql.FIELDS}]) AS held FROM {sql.CURRENT}) USING ({sql.KEY})
    WHERE version_id IS NULL OR (ingestion_time < log_time AND sent <> held)
"""
