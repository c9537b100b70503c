"""Recovery drills that inject failures while ingesting the full log into a scratch table.

Run them to validate a new cluster or file system before using it for the production table.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from rosterlake.maintenance.compaction import INFREQUENT_POLICY
from rosterlake.queries import relations as sql
from rosterlake.queries.ingest import (
    SECOND_DAY,
    THIRD_DAY,
    RESULT_COLUMNS,
    RESULT_SELECT_LIST,
    split_daily_batches,
)
from rosterlake.reports.batches import summarize_batch_outcomes
from rosterlake.sources.datasets import dataset_path, read_dataset, stream_dataset
from rosterlake.sources.log import FolderLog
from rosterlake.storage import materialize, allocate_scratch_folder
from rosterlake.streaming.ingest import ingest_available_now, start_ingest
from rosterlake.streaming.offsets import replay_skipped_batches
from rosterlake.streaming.replay import replay
from rosterlake.table.journal import Commit, Journal
from rosterlake.table.keyed import KeyedTable
from rosterlake.table.users import open_users_table

FAILING_BATCH_NO = 1

_CRASH_MESSAGE = "drill: crash between the commit and the checkpoint"


def _inject_crash_after_commit(commit: Commit) -> None:
    if commit.batch_no == FAILING_BATCH_NO:
        raise RuntimeError(_CRASH_MESSAGE)


class _FaultInjectingJournal(Journal):
    """Journal that fails one batch after its files are written but before they are committed."""

    def append(self, commit: Commit) -> Commit:
        if commit.batch_no == FAILING_BATCH_NO and commit.outcome == "completed":
            raise OSError("drill: storage failure")
        return super().append(commit)


def _ingest_with_failed_batch(
    spark: SparkSession, batches: Sequence[DataFrame]
) -> tuple[FolderLog, KeyedTable]:
    """Ingest the batches under the skip policy, injecting a write failure into one of them."""
    work_dir = allocate_scratch_folder(spark, "drill")
    table = open_users_table(spark, f"{work_dir}/users")
    table.journal = _FaultInjectingJournal(spark, table.journal.folder)
    start_query = partial(
        start_ingest,
        table=table,
        checkpoint=f"{work_dir}/checkpoint",
        on_failure="skip",
        upkeep=INFREQUENT_POLICY,
    )
    replay(batches, f"{work_dir}/log", start_query)
    return FolderLog(spark, f"{work_dir}/log"), open_users_table(spark, table.folder)


def _split_batches_by_offset(log: FolderLog) -> list[DataFrame]:
    """Split the log at each midnight's offsets, so late messages fall into the next batch."""
    batches, remaining_df = [], log.read()
    for cutoff in (SECOND_DAY, THIRD_DAY):
        df = remaining_df.join(
            materialize(log.start_offsets(cutoff), "cuts"), "log_partition"
        )
        batches.append(df.filter("log_offset < start_offset").drop("start_offset"))
        remaining_df = df.filter("log_offset >= start_offset").drop("start_offset")
    return [*batches, remaining_df]


def ingest_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash after the second day's commit, then resume ingestion from the same checkpoint.

    Spark redelivers the committed batch, so the write must be idempotent. Returns the latest
    message per key. ``total_messages`` must equal the number of messages in the log.
    """
    work_dir = allocate_scratch_folder(spark, "drill")
    batches = split_daily_batches(read_dataset(spark, data_dir, "user_log"))
    ingest = partial(
        start_ingest, checkpoint=f"{work_dir}/checkpoint", upkeep=INFREQUENT_POLICY
    )
    failing_ingest = partial(
        ingest,
        table=open_users_table(spark, f"{work_dir}/users"),
        on_commit=_inject_crash_after_commit,
    )
    try:
        replay(batches[: FAILING_BATCH_NO + 1], f"{work_dir}/log", failing_ingest)
    except StreamingQueryException as error:
        if _CRASH_MESSAGE not in str(error):
            raise
    table = open_users_table(spark, f"{work_dir}/users")
    replay(
        batches[FAILING_BATCH_NO + 1 :], f"{work_dir}/log", partial(ingest, table=table)
    )
    snapshot = table.snapshot()
    total_messages = (
        lit(snapshot.commit.running_total).cast("long").alias("total_messages")
    )
    return snapshot.realtime().select(*RESULT_COLUMNS, total_messages)


USERS_AFTER_RESTART_SQL = f"""
    SELECT {RESULT_SELECT_LIST}, (SELECT count(*) FROM user_log) AS total_messages
    FROM {sql.LATEST_MESSAGES}
"""


def ingest_skip_failed_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail the second day's write under the skip policy and report each batch's outcome.

    The stream must continue to the third day. The failed batch is recorded with its error and
    does not count toward ``running_total`` or ``table_rows`` (the row count after each batch).
    """
    batches = split_daily_batches(read_dataset(spark, data_dir, "user_log"))
    _, table = _ingest_with_failed_batch(spark, batches)
    return summarize_batch_outcomes(table)


BATCH_OUTCOMES_SQL = f"""
    WITH batched AS (
        SELECT *, (log_time >= TIMESTAMPTZ '{SECOND_DAY}')::INT
                  + (log_time >= TIMESTAMPTZ '{THIRD_DAY}')::INT AS day_no
        FROM {sql.with_cleaned_places(sql.MESSAGES)})
    SELECT batch_no, if(batch_no = 1, 'failed', 'completed') AS outcome,
           count(*) FILTER (day_no = batch_no) AS message_count,
           count(*) FILTER (day_no <> 1) AS running_total,
           count(DISTINCT ({sql.KEY})) FILTER (day_no <> 1 AND id IS NOT NULL) AS table_rows
    FROM (SELECT DISTINCT day_no AS batch_no FROM batched) JOIN batched ON day_no <= batch_no
    GROUP BY batch_no
"""


def replay_skipped_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skip the second day's batch, finish ingestion, then replay the skipped batch twice.

    The final table must match a run with no failures. Returns the latest message per key and its
    batch number. ``replayed_messages`` and ``total_messages`` must count each message exactly once.
    """
    batches = _split_batches_by_offset(
        FolderLog(spark, dataset_path(data_dir, "user_log"))
    )
    log, table = _ingest_with_failed_batch(spark, batches)
    replay_commits = replay_skipped_batches(log, table) + replay_skipped_batches(
        log, table
    )
    snapshot = table.snapshot()
    commits_df = table.journal.history().select(
        "commit_no", col("batch_no").cast("int")
    )
    total_columns = {
        "replayed_messages": lit(sum(commit.rows_in for commit in replay_commits)).cast(
            "long"
        ),
        "total_messages": lit(snapshot.commit.running_total).cast("long"),
    }
    users_df = snapshot.realtime().join(commits_df, "commit_no")
    return users_df.select(*RESULT_COLUMNS, "batch_no").withColumns(total_columns)


USERS_AFTER_REPLAY_SQL = f"""
    WITH batched AS (
        SELECT log_partition, log_offset,
               (max(log_time) OVER so_far >= TIMESTAMPTZ '{SECOND_DAY}')::INT
               + (max(log_time) OVER so_far >= TIMESTAMPTZ '{THIRD_DAY}')::INT AS batch_no
        FROM user_log WINDOW so_far AS (PARTITION BY log_partition ORDER BY log_offset))
    SELECT {RESULT_SELECT_LIST}, batch_no,
           (SELECT count(*) FROM batched WHERE batch_no = {FAILING_BATCH_NO}) AS replayed_messages,
           (SELECT count(*) FROM user_log) AS total_messages
    FROM {sql.LATEST_MESSAGES} JOIN batched USING (log_partition, log_offset)
"""


def ingest_after_lost_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest two days, then restart from the second day with the same table and a new checkpoint.

    The new run resets batch numbers to 0 and reprocesses one day. Its batches must not be mistaken
    for replays or create duplicate rows. ``run_no`` identifies the run that last wrote each row.
    """
    work_dir = allocate_scratch_folder(spark, "ingest")
    table = open_users_table(spark, f"{work_dir}/users")
    df = stream_dataset(spark, data_dir, "user_log")
    log_time = col("log_time")
    ingest_available_now(
        df.filter(log_time < lit(THIRD_DAY)), table, f"{work_dir}/lost-checkpoint"
    )
    first_run_commit_no = table.journal.head().commit_no
    ingest_available_now(
        df.filter(log_time >= lit(SECOND_DAY)), table, f"{work_dir}/new-checkpoint"
    )
    run_no = when(col("commit_no") > first_run_commit_no, 2).otherwise(1)
    return table.snapshot().realtime().select(*RESULT_COLUMNS, run_no.alias("run_no"))


USERS_AFTER_TWO_RUNS_SQL = f"""
    SELECT {RESULT_SELECT_LIST}, if(log_time >= TIMESTAMPTZ '{SECOND_DAY}', 2, 1) AS run_no
    FROM {sql.LATEST_MESSAGES}
"""
