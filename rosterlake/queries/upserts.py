"""Batch writes to a users table initialized from the stored versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, when

from rosterlake.functions.places import partition_path
from rosterlake.maintenance.cleaning import stored_rows
from rosterlake.maintenance.erasure import erase_ids
from rosterlake.maintenance.repair import remove_moved_rows, repair_states
from rosterlake.queries import relations as sql
from rosterlake.queries.inputs import create_users_table
from rosterlake.schemas import PLACE, USER_FIELDS
from rosterlake.sources.datasets import read_dataset
from rosterlake.storage import allocate_scratch_folder
from rosterlake.table import loads
from rosterlake.table.keyed import KeyedTable
from rosterlake.table.users import ARCHIVE_LAYOUT


def backfill_user_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the entire log into the table as one batch and return the resulting table.

    Use this to catch up after skipped batches or a late start. Messages use ``log_time`` as their
    ingestion time, so they never overwrite newer rows and the backfill is idempotent. ``origin``
    indicates whether a row came from the log or was already stored.
    """
    table = create_users_table(spark, data_dir)
    loads.backfill_messages(table, read_dataset(spark, data_dir, "user_log"))
    origin = when(col("log_offset").isNull(), "stored").otherwise("log").alias("origin")
    return table.snapshot().realtime().select(*USER_FIELDS, "ingestion_time", origin)


BACKFILLED_USERS_SQL = f"""
    WITH rivals AS (
        SELECT {sql.FIELDS}, log_time AS ingestion_time, 'log' AS origin,
               [1, log_partition, log_offset] AS precedence
        FROM {sql.KEYED_MESSAGES}
        UNION ALL
        SELECT {sql.FIELDS}, ingestion_time, 'stored', [0, version_id] FROM user_versions)
    SELECT * EXCLUDE (precedence)
    FROM {sql.latest_per_key("rivals", sql.KEY, "ingestion_time, precedence")}
"""


def upsert_user_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the decoded records and return the resulting table.

    The latest row per key is kept in full, and ties go to the incoming row. The batch is a single
    append-only commit, and records without an id are quarantined. ``outcome`` indicates whether
    each key was inserted, updated or kept.
    """
    table = create_users_table(spark, data_dir)
    initial_commit_no = table.journal.head().commit_no
    loads.upsert_updates(table, read_dataset(spark, data_dir, "user_updates"))
    outcome = (
        when(col("commit_no") == initial_commit_no, "kept")
        .when(col("first_commit_no") == initial_commit_no, "updated")
        .otherwise("inserted")
    )
    users = table.snapshot().realtime()
    return users.select(*USER_FIELDS, "ingestion_time", outcome.alias("outcome"))


UPSERTED_USERS_SQL = f"""
    WITH rivals AS (
        SELECT {sql.FIELDS}, ingestion_time, [1, update_id] AS precedence FROM {sql.KEYED_UPDATES}
        UNION ALL SELECT {sql.FIELDS}, ingestion_time, [0, version_id] FROM user_versions),
    labelled AS (
        SELECT *, CASE WHEN precedence[1] = 0 THEN 'kept'
                       WHEN min(precedence[1]) OVER (PARTITION BY {sql.KEY}) = 0 THEN 'updated'
                       ELSE 'inserted' END AS outcome
        FROM rivals)
    SELECT * EXCLUDE (precedence)
    FROM {sql.latest_per_key("labelled", sql.KEY, "ingestion_time, precedence")}
"""


def upsert_global_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert with the id as a global key; ``moved_from`` is a moved user's previous partition.

    The table always has one row per id: the commit that writes a user to a new partition also
    deletes the old row. A stale, late-arriving record never changes a user's partition.
    """
    table = create_users_table(spark, data_dir, global_key=True)
    loads.upsert_updates_globally(table, read_dataset(spark, data_dir, "user_updates"))
    snapshot = table.snapshot()
    was_stored = col("version_id").isNotNull()
    tombstones = snapshot.change_files().filter(col("is_deleted") & was_stored)
    tombstones = tombstones.select("id", partition_path().alias("moved_from"))
    users = snapshot.realtime().join(tombstones, "id", "left")
    return users.select(*USER_FIELDS, "ingestion_time", "moved_from")


GLOBALLY_UPSERTED_USERS_SQL = f"""
    WITH held AS {sql.LATEST_PER_ID},
    rivals AS (
        SELECT {sql.FIELDS}, ingestion_time, [1, update_id] AS precedence FROM {sql.KEYED_UPDATES}
        UNION ALL SELECT {sql.FIELDS}, ingestion_time, [0, version_id] FROM held)
    SELECT {sql.FIELDS}, ingestion_time, nullif(old_path, {sql.PARTITION_PATH}) AS moved_from
    FROM {sql.latest_per_key("rivals", "id", "ingestion_time, precedence")}
    LEFT JOIN (SELECT id, {sql.PARTITION_PATH} AS old_path FROM held) USING (id)
"""


def remove_rows_left_by_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate users across partitions and count the rows kept and removed per partition.

    Keeping only each user's latest location rekeys the table from location and id to id alone, in
    a single commit.
    """
    table = create_users_table(spark, data_dir)
    snapshot = table.snapshot(remove_moved_rows(table))
    is_deleted = col("is_deleted")
    current_rows = snapshot.realtime()
    tombstones = snapshot.change_files()
    return (
        current_rows.unionByName(tombstones, allowMissingColumns=True)
        .groupBy(*PLACE)
        .agg(count_if(~is_deleted).alias("kept"), count_if(is_deleted).alias("removed"))
    )


DEDUPLICATION_COUNTS_SQL = f"""
    SELECT {sql.PLACE_LIST}, count(*) FILTER (is_newest) AS kept, count(*) - kept AS removed
    FROM (SELECT *, version_id IN (SELECT version_id FROM {sql.LATEST_PER_ID}) AS is_newest
          FROM {sql.CURRENT})
    GROUP BY {sql.PLACE_LIST}
"""


def repair_unknown_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move users with an unknown state to the state given by the city lookup table.

    Filters on their actual state would otherwise miss these users. Only cities that map to exactly
    one state are repaired. Returns one row per repaired user, where ``outcome`` shows how any
    conflict with an existing row in the target partition was resolved.
    """
    city_states = read_dataset(spark, data_dir, "city_states")
    return repair_states(create_users_table(spark, data_dir), city_states)


REPAIRED_STATES_SQL = f"""
    WITH users AS {sql.CURRENT},
    listed AS (SELECT country, city, min(state) AS new_state FROM {sql.with_cleaned_places("city_states")}
               GROUP BY ALL HAVING count(DISTINCT state) = 1 AND new_state <> 'unknown')
    SELECT lost.country, lost.city, lost.id, lost.version_id, new_state,
           CASE WHEN rival.id IS NULL THEN 'moved'
                WHEN (lost.ingestion_time, lost.version_id)
                     > (rival.ingestion_time, rival.version_id) THEN 'replaced'
                ELSE 'dropped' END AS outcome
    FROM users lost JOIN listed USING (country, city)
    LEFT JOIN users rival ON (rival.country, rival.state, rival.city, rival.id)
                             = (lost.country, new_state, lost.city, lost.id)
    WHERE lost.state = 'unknown'
"""


def erase_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every version, hard-delete the ids in the incoming batch, and return the remaining rows.

    Right-to-be-forgotten requests also cover old versions and previous partitions. The result is
    read from all data files, even those no commit references, to verify physical deletion.
    """
    archive = KeyedTable(
        spark, allocate_scratch_folder(spark, "archive"), ARCHIVE_LAYOUT
    )
    archive.load(read_dataset(spark, data_dir, "user_versions"))
    erase_ids(archive, read_dataset(spark, data_dir, "user_updates"))
    return stored_rows(archive).select("version_id", *USER_FIELDS, "ingestion_time")


REMAINING_VERSIONS_SQL = f"""
    SELECT version_id, {sql.FIELDS}, ingestion_time
    FROM user_versions ANTI JOIN user_updates USING (id)
"""
