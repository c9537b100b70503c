"""Streaming queries that ingest all available data into the users table and then stop."""

from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rosterlake.functions.dates import build_period_conditions
from rosterlake.maintenance.compaction import (
    EVERY_SECOND_COMMIT_POLICY,
    INFREQUENT_POLICY,
)
from rosterlake.operators.ranges import range_partition_id
from rosterlake.queries import relations as sql
from rosterlake.schemas import USER_FIELDS, USER_KEY
from rosterlake.sources.datasets import dataset_path, read_dataset, stream_dataset
from rosterlake.sources.log import FolderLog
from rosterlake.storage import materialize, allocate_scratch_folder
from rosterlake.streaming.ingest import (
    ingest_available_now,
    start_ingest,
    start_upserts,
)
from rosterlake.streaming.offsets import compute_consumer_lag
from rosterlake.streaming.replay import replay
from rosterlake.table.loads import import_versions
from rosterlake.table.settings import DYNAMIC_BUCKET_SETTINGS
from rosterlake.table.users import to_view_rows, open_users_table

SECOND_DAY = datetime(2025, 3, 14, tzinfo=timezone.utc)
THIRD_DAY = datetime(2025, 3, 15, tzinfo=timezone.utc)
UPDATE_BATCHES = 3

# Columns that identify which message was retained for each key.
RESULT_COLUMNS = (*USER_KEY, "email", "log_partition", "log_offset")
RESULT_SELECT_LIST = ", ".join(RESULT_COLUMNS)


def split_daily_batches(df: DataFrame) -> list[DataFrame]:
    """Split messages by ``log_time`` into batches before, during and after the second day."""
    return [
        df.filter(cond)
        for cond in build_period_conditions(col("log_time"), [SECOND_DAY, THIRD_DAY])
    ]


def ingest_user_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full log into a new users table and return its real-time view.

    Each batch is decoded, sanitized, assigned a single ``ingestion_time`` and committed. Messages
    without an id are quarantined. The most recently sent record is kept for each id and location.
    The ``ingest`` command runs the same stream indefinitely.
    """
    work_dir = allocate_scratch_folder(spark, "ingest")
    table = open_users_table(spark, f"{work_dir}/users")
    ingest_available_now(
        stream_dataset(spark, data_dir, "user_log"), table, f"{work_dir}/checkpoint"
    )
    users_df = to_view_rows(table.snapshot().realtime())
    return users_df.select(*USER_FIELDS, "partition_path", "ingestion_time")


def ingest_from_latest(
    spark: SparkSession, data_dir: str, joined_at: datetime = SECOND_DAY
) -> DataFrame:
    """Ingest the log starting from the latest offsets as of ``joined_at``.

    Each log partition is read from its first message sent at or after that time, so late messages
    at higher offsets are still included. Returns the latest message per key.
    """
    work_dir = allocate_scratch_folder(spark, "ingest")
    table = open_users_table(spark, f"{work_dir}/users")
    checkpoint = f"{work_dir}/checkpoint"
    log = FolderLog(spark, dataset_path(data_dir, "user_log"))
    ingest_available_now(log.stream(checkpoint, start=joined_at), table, checkpoint)
    return table.snapshot().realtime().select(*RESULT_COLUMNS)


USERS_AFTER_LATE_START_SQL = f"""
    WITH starts AS (SELECT log_partition, min(log_offset) AS start_offset FROM user_log
                    WHERE log_time >= TIMESTAMPTZ '{SECOND_DAY}' GROUP BY log_partition),
    seen AS (SELECT * FROM {sql.KEYED_MESSAGES} JOIN starts USING (log_partition)
             WHERE log_offset >= start_offset)
    SELECT {RESULT_SELECT_LIST} FROM {sql.latest_per_key("seen", sql.KEY, sql.MESSAGE_ORDER_BY)}
"""


def measure_consumer_lag(
    spark: SparkSession, data_dir: str, stopped_at: datetime = THIRD_DAY
) -> DataFrame:
    """Ingest the log up to ``stopped_at`` and report consumer lag per log partition.

    In each partition, the consumer stops before the first message sent at or after that time.
    Committed offsets are read from the table's commits, not from the streaming checkpoint.
    """
    work_dir = allocate_scratch_folder(spark, "ingest")
    table = open_users_table(spark, f"{work_dir}/users")
    checkpoint = f"{work_dir}/checkpoint"
    log = FolderLog(spark, dataset_path(data_dir, "user_log"))
    cutoffs_df = materialize(log.start_offsets(stopped_at), "stops")
    stream_df = (
        log.stream(checkpoint)
        .join(cutoffs_df, "log_partition")
        .filter("log_offset < start_offset")
    )
    ingest_available_now(stream_df, table, checkpoint)
    return compute_consumer_lag(log, open_users_table(spark, table.folder))


CONSUMER_LAG_SQL = f"""
    WITH marked AS (
        SELECT *, max(log_time) OVER (PARTITION BY log_partition ORDER BY log_offset)
                  >= TIMESTAMPTZ '{THIRD_DAY}' AS is_pending
        FROM user_log)
    SELECT log_partition, max(log_offset) FILTER (NOT is_pending) AS committed_offset,
           max(log_offset) AS end_offset, count(*) FILTER (NOT is_pending) AS committed_messages,
           count(*) FILTER (is_pending) AS pending_messages,
           coalesce(sum(octet_length(msg_value)) FILTER (is_pending), 0)::BIGINT AS pending_bytes,
           min(log_time) FILTER (is_pending) AS oldest_pending
    FROM marked GROUP BY log_partition
"""


def ingest_with_inline_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest daily batches, compacting after every second commit, and return both views.

    This shows how the views diverge: ``users_rt`` has all three days, while ``users_ro`` only has
    data up to the last compaction. A day with no valid records does not count as a commit.
    """
    work_dir = allocate_scratch_folder(spark, "ingest")
    table = open_users_table(spark, f"{work_dir}/users")
    checkpoint = f"{work_dir}/checkpoint"
    start_query = partial(
        start_ingest,
        table=table,
        checkpoint=checkpoint,
        upkeep=EVERY_SECOND_COMMIT_POLICY,
    )
    replay(
        split_daily_batches(read_dataset(spark, data_dir, "user_log")),
        f"{work_dir}/log",
        start_query,
    )
    snapshot = table.snapshot()
    realtime_df = snapshot.realtime().withColumn("view_name", lit("users_rt"))
    read_optimized_df = snapshot.read_optimized().withColumn(
        "view_name", lit("users_ro")
    )
    return realtime_df.union(read_optimized_df).select("view_name", *RESULT_COLUMNS)


VIEWS_AFTER_DAILY_BATCHES_SQL = f"""
    WITH committed AS (
        SELECT *, dense_rank() OVER (ORDER BY log_time >= TIMESTAMPTZ '{SECOND_DAY}',
                                              log_time >= TIMESTAMPTZ '{THIRD_DAY}') AS commit_no
        FROM {sql.KEYED_MESSAGES}),
    compacted AS (SELECT * FROM committed QUALIFY commit_no <= max(commit_no) OVER () // 2 * 2)
    SELECT 'users_rt' AS view_name, {RESULT_SELECT_LIST}
    FROM {sql.latest_per_key("committed", sql.KEY, sql.MESSAGE_ORDER_BY)}
    UNION ALL
    SELECT 'users_ro', {RESULT_SELECT_LIST} FROM {sql.latest_per_key("compacted", sql.KEY, sql.MESSAGE_ORDER_BY)}
"""


def ingest_with_global_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest daily batches with the id as a global key, so each user has one row.

    When a newer message changes a user's location, the same commit deletes the old row.
    Returns the latest message per id, including the user's current location.
    """
    work_dir = allocate_scratch_folder(spark, "ingest")
    table = open_users_table(spark, f"{work_dir}/users", DYNAMIC_BUCKET_SETTINGS)
    start_query = partial(
        start_ingest,
        table=table,
        checkpoint=f"{work_dir}/checkpoint",
        global_key=True,
        upkeep=INFREQUENT_POLICY,
    )
    replay(
        split_daily_batches(read_dataset(spark, data_dir, "user_log")),
        f"{work_dir}/log",
        start_query,
    )
    return table.snapshot().realtime().select(*RESULT_COLUMNS)


USERS_IN_LAST_PLACE_SQL = f"""
    SELECT {RESULT_SELECT_LIST} FROM {sql.latest_per_key(sql.KEYED_MESSAGES, "id", sql.MESSAGE_ORDER_BY)}
"""


def stream_upsert_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of decoded records in arrival order, ignoring stale updates.

    Precedence depends on ``ingestion_time``, not batch order; on a tie, the incoming record replaces
    the stored row. Returns one row per key, with a null ``update_id`` if the stored row was kept.
    """
    work_dir = allocate_scratch_folder(spark, "upserts")
    table = open_users_table(spark, f"{work_dir}/users")
    import_versions(table, read_dataset(spark, data_dir, "user_versions"))
    updates_df = read_dataset(spark, data_dir, "user_updates")
    batch_no = range_partition_id(updates_df, ["update_id"], UPDATE_BATCHES)
    batches = [updates_df.filter(batch_no == i) for i in range(UPDATE_BATCHES)]
    checkpoint = f"{work_dir}/checkpoint"
    start_query = partial(
        start_upserts, table=table, checkpoint=checkpoint, upkeep=INFREQUENT_POLICY
    )
    replay(batches, f"{work_dir}/updates", start_query)
    return (
        table.snapshot()
        .realtime()
        .select(*USER_KEY, "email", "ingestion_time", "update_id")
    )


USERS_AFTER_LATE_ROWS_SQL = f"""
    WITH rivals AS (
        SELECT *, 1 AS precedence, update_id AS position FROM {sql.KEYED_UPDATES}
        UNION ALL BY NAME SELECT *, 0 AS precedence, version_id AS position FROM user_versions)
    SELECT {sql.KEY}, email, ingestion_time, update_id
    FROM {sql.latest_per_key("rivals", sql.KEY, "ingestion_time, precedence, position")}
"""
