"""Queries over the real-time and read-optimized views of the users table."""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rosterlake.functions.places import matches_location, matches_partition_paths
from rosterlake.operators.latest import newest
from rosterlake.queries import relations as sql
from rosterlake.queries.inputs import read_history
from rosterlake.reports.population import find_users, build_previews
from rosterlake.schemas import PLACE, USER_FIELDS, USER_KEY, VERSION_ORDER
from rosterlake.sources.datasets import read_parquet_with_schema, read_dataset
from rosterlake.storage import allocate_scratch_folder
from rosterlake.table.exports import export_partition
from rosterlake.table.loads import import_versions
from rosterlake.table.mirror import MIRROR_SCHEMA, refresh_mirror
from rosterlake.table.users import to_table_rows, to_view_rows, open_users_table
from rosterlake.table.versions import (
    get_compacted_rows,
    completed,
    get_current_rows,
    is_compacted,
    get_last_compaction_id,
)

COUNTRY = "Velmora"
STATE = "Tamberel"
CITY = "Korvassa"
REQUESTED_PATHS = (
    f"{COUNTRY}/{STATE}/{CITY}",
    f"country={COUNTRY}/state={STATE}/city={CITY}",
)
PREVIEW_ROWS = 10
RECENT_ROWS = 5
INITIAL_SYNC_CUTOFF = datetime(2025, 3, 12, tzinfo=timezone.utc)

_STATE_FILTER = f"country = '{COUNTRY}' AND state = '{STATE}'"
_CITY_FILTER = f"{_STATE_FILTER} AND city = '{CITY}'"


def _load_realtime_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_current_rows(read_dataset(spark, data_dir, "user_versions"))


def _load_read_optimized_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_compacted_rows(*read_history(spark, data_dir))


def realtime_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each key, including uncompacted changes.

    A key consists of a location and an id. Versions are ordered by ``ingestion_time``, then
    ``version_id``, so a row committed later with an older timestamp does not take precedence.
    """
    return to_view_rows(_load_realtime_view(spark, data_dir))


REALTIME_VIEW_SQL = f"""
    SELECT {sql.FIELDS}, ingestion_time, {sql.PARTITION_PATH} AS partition_path FROM {sql.CURRENT}
"""


def read_optimized_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table as of its last completed compaction.

    This view skips pending changes for faster reads. It is empty until a compaction has completed;
    failed and unfinished compactions are ignored.
    """
    return to_view_rows(_load_read_optimized_view(spark, data_dir))


READ_OPTIMIZED_VIEW_SQL = f"""
    SELECT {sql.FIELDS}, ingestion_time, {sql.PARTITION_PATH} AS partition_path FROM {sql.COMPACTED}
"""


def preview_users(
    spark: SparkSession,
    data_dir: str,
    country: str = COUNTRY,
    state: str = STATE,
    city: str = CITY,
) -> DataFrame:
    """Preview ten users each from the whole read-optimized view, one state and one city.

    This is for data exploration, so row selection is nondeterministic. ``preview`` is ``all``,
    ``state`` or ``city``, and ``row_no`` numbers the rows within each preview.
    """
    versions, commits = read_history(spark, data_dir)
    compacted = versions.filter(
        col("commit_id") < get_last_compaction_id(commits).first()[0]
    )
    preview_filters = {
        "all": lit(True),
        "state": matches_location(country, state),
        "city": matches_location(country, state, city),
    }
    previews = build_previews(compacted, preview_filters, PREVIEW_ROWS)
    return previews.select("preview", "row_no", *USER_KEY, "firstname", "email")


def state_users(
    spark: SparkSession, data_dir: str, country: str = COUNTRY, state: str = STATE
) -> DataFrame:
    """Write the read-optimized view, then read one state's users using partition pruning.

    The table is partitioned by location, so other states' files are neither listed nor opened. A
    user stored in two of the state's cities appears twice.
    """
    table = open_users_table(spark, allocate_scratch_folder(spark, "users"))
    versions, commits = read_history(spark, data_dir)
    import_versions(table, versions.filter(is_compacted(commits)))
    users_in_state = table.snapshot().under(country, state).read_optimized()
    return users_in_state.select("id", "firstname", "city")


STATE_USERS_SQL = (
    f"SELECT id, firstname, city FROM {sql.COMPACTED} WHERE {_STATE_FILTER}"
)


def partition_path_filter(
    spark: SparkSession, data_dir: str, paths: Sequence[str] = REQUESTED_PATHS
) -> DataFrame:
    """Filter the read-optimized view by partition path.

    The views expose the path as a ``country/state/city`` column regardless of the directory names
    on disk, so Hive-style ``name=value`` paths match no rows.
    """
    path_col = col("partition_path")
    matched_users = to_view_rows(_load_read_optimized_view(spark, data_dir)).filter(
        matches_partition_paths(paths)
    )
    return matched_users.select(
        path_col.alias("asked_path"), "id", "firstname", "email", "state", "city"
    )


USERS_BY_PATH_SQL = f"""
    SELECT {sql.PARTITION_PATH} AS asked_path, id, firstname, email, state, city
    FROM {sql.COMPACTED} WHERE asked_path IN {REQUESTED_PATHS}
"""


def recent_city_users(
    spark: SparkSession,
    data_dir: str,
    country: str = COUNTRY,
    state: str = STATE,
    city: str = CITY,
) -> DataFrame:
    """Return the five most recently ingested users in one city, from the read-optimized view.

    This is a quick freshness check. Rows in a batch share a timestamp, so ties are common and go to
    the row written last. ``recency_rank`` 1 is the most recent.
    """
    users_in_city = _load_read_optimized_view(spark, data_dir).filter(
        matches_location(country, state, city)
    )
    return newest(
        users_in_city, PLACE, VERSION_ORDER, RECENT_ROWS, "recency_rank"
    ).select(
        "recency_rank", "id", "firstname", "email", "state", "city", "ingestion_time"
    )


RECENT_IN_CITY_SQL = f"""
    SELECT row_number() OVER (ORDER BY ingestion_time DESC, version_id DESC)::INT AS recency_rank,
           id, firstname, email, state, city, ingestion_time
    FROM {sql.COMPACTED} WHERE {_CITY_FILTER} QUALIFY recency_rank <= {RECENT_ROWS}
"""


def recent_users_per_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most recently ingested users per partition, from the real-time view.

    This helps identify partitions that have stopped receiving data. Each user is ranked once per
    partition regardless of their version count, and ties go to the row written last.
    """
    recent_users = newest(
        _load_realtime_view(spark, data_dir),
        PLACE,
        VERSION_ORDER,
        RECENT_ROWS,
        "recency_rank",
    )
    return recent_users.select(
        *PLACE, "recency_rank", "id", "firstname", "email", "ingestion_time"
    )


RECENT_PER_PARTITION_SQL = f"""
    SELECT {sql.PLACE_LIST},
           row_number() OVER (PARTITION BY {sql.PLACE_LIST}
                              ORDER BY ingestion_time DESC, version_id DESC)::INT AS recency_rank,
           id, firstname, email, ingestion_time
    FROM {sql.CURRENT} QUALIFY recency_rank <= {RECENT_ROWS}
"""


def lookup_users_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current rows for the ids in the incoming batch, across all partitions.

    The partition cannot be derived from an id, so one full table scan looks up all ids. Returns
    one row for each partition that contains the id.
    """
    versions = read_dataset(spark, data_dir, "user_versions")
    matched_users = find_users(versions, read_dataset(spark, data_dir, "user_updates"))
    return matched_users.select(*USER_FIELDS, "ingestion_time")


USERS_BY_ID_SQL = f"""
    SELECT {sql.FIELDS}, ingestion_time FROM {sql.CURRENT} WHERE id IN (SELECT id FROM user_updates)
"""


def export_partition_snapshot(
    spark: SparkSession,
    data_dir: str,
    country: str = COUNTRY,
    state: str = STATE,
    city: str = CITY,
) -> DataFrame:
    """Export the current snapshot of one partition and read it back.

    The export is plain Parquet with pending changes merged in, for consumers that need one city and
    cannot read the table format. The ``snapshot`` command does the same for a stored table.
    """
    output_dir = allocate_scratch_folder(spark, "snapshot")
    return export_partition(
        _load_realtime_view(spark, data_dir), country, state, city, output_dir
    )


PARTITION_SNAPSHOT_SQL = (
    f"SELECT {sql.FIELDS}, ingestion_time FROM {sql.CURRENT} WHERE {_CITY_FILTER}"
)


def mirror_table_as_plain_files(
    spark: SparkSession, data_dir: str, first_run: datetime = INITIAL_SYNC_CUTOFF
) -> DataFrame:
    """Mirror the table as of ``first_run``, upsert the remaining versions and refresh the mirror.

    The mirror serves tools that support Parquet but not this table format, so it is read back as
    plain Parquet. ``run_no`` is 2 for partitions that received rows and 1 for unchanged partitions.
    """
    versions, commits = read_history(spark, data_dir)
    initial_commits = completed(commits).filter(col("finished_at") <= lit(first_run))
    work_dir = allocate_scratch_folder(spark, "mirror")
    table = open_users_table(spark, f"{work_dir}/users")
    mirror_dir = f"{work_dir}/mirror"
    import_versions(table, versions.join(initial_commits, "commit_id", "left_semi"))
    refresh_mirror(table, mirror_dir)
    table.upsert(
        to_table_rows(versions.join(initial_commits, "commit_id", "left_anti"))
    )
    refresh_mirror(open_users_table(spark, table.folder), mirror_dir)
    return read_parquet_with_schema(spark, MIRROR_SCHEMA, mirror_dir)


MIRRORED_USERS_SQL = f"""
    WITH early AS (SELECT commit_id FROM table_commits
                   WHERE outcome = 'completed' AND finished_at <= TIMESTAMPTZ '{INITIAL_SYNC_CUTOFF}'),
    runs AS (SELECT {sql.PLACE_LIST}, max(if(commit_id IN (FROM early), 1, 2)) AS run_no
             FROM user_versions GROUP BY {sql.PLACE_LIST})
    SELECT {sql.FIELDS}, ingestion_time, run_no
    FROM {sql.CURRENT} JOIN runs USING ({sql.PLACE_LIST})
"""
