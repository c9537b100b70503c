"""Table history queries: commits, time travel, incremental changes and location changes."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from rosterlake.queries import relations as sql
from rosterlake.queries.inputs import read_history
from rosterlake.reports import changes
from rosterlake.schemas import USER_FIELDS
from rosterlake.sources.datasets import read_dataset
from rosterlake.table.versions import get_rows_as_of

START_TIME = datetime(2025, 3, 8, tzinfo=timezone.utc)
END_TIME = datetime(2025, 3, 12, tzinfo=timezone.utc)


def commit_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row counts per commit, with running totals per run and for the whole table.

    Counts are derived from the history because a counter in the consumer would reset on restart.
    Returns one row per delta commit, but only completed commits contribute to the totals.
    """
    return changes.compute_commit_totals(*read_history(spark, data_dir))


COMMIT_TOTALS_SQL = f"""
    WITH deltas AS (
        SELECT commit_id, run_id, batch_no, outcome, count(version_id) AS row_count,
               count(DISTINCT {sql.PARTITION_PATH}) AS partition_count
        FROM table_commits LEFT JOIN user_versions USING (commit_id)
        WHERE commit_kind = 'delta' GROUP BY ALL)
    SELECT *,
           sum(if(outcome = 'completed', row_count, 0))
               OVER (PARTITION BY run_id ORDER BY commit_id)::BIGINT AS run_total,
           sum(if(outcome = 'completed', row_count, 0))
               OVER (ORDER BY commit_id)::BIGINT AS overall_total
    FROM deltas
"""


def table_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = START_TIME
) -> DataFrame:
    """Return a snapshot of the users table as of ``moment``.

    Use this to reproduce an old report or inspect the state before a bad batch. A row's visibility
    depends on its commit's completion time, not its ``ingestion_time``.
    """
    users_df = get_rows_as_of(*read_history(spark, data_dir), moment)
    return users_df.select(*USER_FIELDS, "ingestion_time", "commit_id")


USERS_AS_OF_START_SQL = (
    f"SELECT {sql.FIELDS}, ingestion_time, commit_id FROM {sql.as_of(START_TIME)}"
)


def incremental_changes(
    spark: SparkSession,
    data_dir: str,
    since: datetime = START_TIME,
    until: datetime = END_TIME,
) -> DataFrame:
    """Return the net inserts and updates between two timestamps for downstream consumers.

    Applying them to the snapshot at ``since`` produces the snapshot at ``until``. Returns at most
    one row per key. A new version counts as an update even if its values are unchanged.
    """
    return changes.compute_net_changes(*read_history(spark, data_dir), since, until)


NET_CHANGES_SQL = f"""
    SELECT {sql.FIELDS}, if(old_version_id IS NULL, 'insert', 'update') AS change_kind,
           version_id, old_version_id
    FROM {sql.as_of(END_TIME)}
    LEFT JOIN (SELECT {sql.KEY}, version_id AS old_version_id FROM {sql.as_of(START_TIME)})
        USING ({sql.KEY})
    WHERE version_id IS DISTINCT FROM old_version_id
"""


def user_history_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each user's SCD Type 2 history with validity intervals.

    A new interval starts whenever any field changes, including the location. ``valid_to`` is the
    start of the next interval, or null for the current one, which supports point-in-time joins.
    """
    return changes.build_history_intervals(
        read_dataset(spark, data_dir, "user_versions")
    )


HISTORY_INTERVALS_SQL = f"""
    WITH openings AS (
        SELECT *, to_json([{sql.FIELDS}]) AS content
        FROM {sql.latest_per_key("user_versions", "id, ingestion_time", "version_id")}
        QUALIFY content IS DISTINCT FROM
                lag(content) OVER (PARTITION BY id ORDER BY ingestion_time))
    SELECT id, row_number() OVER timeline AS interval_no, version_id, email, phone,
           {sql.PLACE_LIST}, ingestion_time AS valid_from,
           lead(ingestion_time) OVER timeline AS valid_to
    FROM openings WINDOW timeline AS (PARTITION BY id ORDER BY ingestion_time)
"""


def view_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users whose rows are missing or stale in the read-optimized view.

    These changes are not visible in that view until the next compaction. ``behind_seconds`` is
    the ingestion time difference between the current row and the read-optimized row.
    """
    return changes.compute_view_staleness(*read_history(spark, data_dir))


STALE_KEYS_SQL = f"""
    SELECT {sql.KEY}, if(ro.version_id IS NULL, 'missing', 'outdated') AS problem,
           rt.version_id AS rt_version_id, ro.version_id AS ro_version_id,
           (epoch_us(rt.ingestion_time) - epoch_us(ro.ingestion_time)) // 1000000 AS behind_seconds
    FROM {sql.CURRENT} rt LEFT JOIN {sql.COMPACTED} ro USING ({sql.KEY})
    WHERE rt.version_id IS DISTINCT FROM ro.version_id
"""


def stale_rows_after_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows superseded by a location change, which inflate table-wide counts.

    Rows are keyed by id and location, so a location change inserts a row without deleting the old
    one. Each stale row includes the partition path and ingestion time of the user's latest row.
    """
    return changes.find_superseded_location_rows(
        read_dataset(spark, data_dir, "user_versions")
    )


SUPERSEDED_LOCATION_ROWS_SQL = f"""
    SELECT {sql.KEY}, ingestion_time, first({sql.PARTITION_PATH}) OVER newest_first AS latest_path,
           first(ingestion_time) OVER newest_first AS latest_time
    FROM {sql.CURRENT}
    WINDOW newest_first AS (PARTITION BY id ORDER BY ingestion_time DESC, version_id DESC)
    QUALIFY row_number() OVER newest_first > 1
"""


def city_move_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate user location changes to measure movement across partitions.

    A move is two consecutive versions of an id with different locations. Returns one row per origin
    and destination, with the move count, distinct user count and latest move time.
    """
    return changes.aggregate_location_changes(
        read_dataset(spark, data_dir, "user_versions")
    )


MOVE_FLOWS_SQL = f"""
    SELECT from_path, to_path, count(*) AS move_count, count(DISTINCT id) AS user_count,
           max(ingestion_time) AS last_move
    FROM (SELECT id, ingestion_time, {sql.PARTITION_PATH} AS to_path,
                 lag(to_path) OVER (PARTITION BY id ORDER BY ingestion_time, version_id)
                     AS from_path
          FROM user_versions)
    WHERE from_path <> to_path GROUP BY ALL
"""
