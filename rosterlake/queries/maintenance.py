"""Compaction, cleaning, data layout and indexing for the users table."""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, lit

from rosterlake.functions.dates import build_period_conditions
from rosterlake.maintenance import cleaning, clustering, statistics
from rosterlake.maintenance.buckets import BucketedUsers
from rosterlake.maintenance.compaction import compact_with_report
from rosterlake.maintenance.key_filters import probe_filters, write_filters
from rosterlake.maintenance.sizing import resize_files
from rosterlake.queries import relations as sql
from rosterlake.queries.inputs import (
    create_table_with_pending_versions,
    create_users_table,
)
from rosterlake.schemas import PLACE, USER_KEY
from rosterlake.sources.datasets import read_dataset
from rosterlake.storage import materialized, allocate_scratch_folder
from rosterlake.table.index import read_saved_stats
from rosterlake.table.loads import upsert_updates
from rosterlake.table.settings import DEFAULT_NUM_BUCKETS, MAX_FILE_BYTES, TableSettings
from rosterlake.table.users import to_table_rows, open_users_table
from rosterlake.table.versions import get_current_rows

LOAD_CUTOFFS = (
    datetime(2025, 3, 8, tzinfo=timezone.utc),
    datetime(2025, 3, 14, tzinfo=timezone.utc),
)
RANGE_COLUMNS = ("dob", "zipcode")
RANGE_SLICES = 64
FROM_NAME, TO_NAME = "Ka", "Kb"

# The versions written to one partition by one commit are treated as one file.
_FILE_KEY = ("commit_id", *PLACE)


def compact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the base rows and pending changes, compact them and report per-partition counts.

    Compaction refreshes the read-optimized view and removes the merge cost for real-time readers.
    Only partitions with pending rows are ``rewritten``; ``replaced_rows`` counts the superseded
    base rows.
    """
    return compact_with_report(create_table_with_pending_versions(spark, data_dir))


COMPACTED_PARTITIONS_SQL = f"""
    SELECT {sql.PLACE_LIST}, count(*) FILTER (was_base) AS rows_before,
           count(*) FILTER (is_pending) AS pending_rows, count(*) FILTER (is_base) AS rows_after,
           count(*) FILTER (was_base AND NOT is_base) AS replaced_rows,
           bool_or(is_pending) AS rewritten
    FROM (SELECT *, NOT {sql.IS_COMPACTED} AS is_pending,
                 version_id IN (SELECT version_id FROM {sql.COMPACTED}) AS was_base,
                 version_id IN (SELECT version_id FROM {sql.CURRENT}) AS is_base
          FROM user_versions)
    GROUP BY ALL
"""


def clean_old_versions(
    spark: SparkSession, data_dir: str, keep_versions: int = cleaning.KEEP_VERSIONS
) -> DataFrame:
    """Load and compact each period, clean the table, and list the retained base versions.

    Each compaction leaves the previous base version on storage. Cleaning retains the latest
    ``keep_versions`` per partition for in-flight readers, and deletes older versions and compacted
    change files. ``round_no`` is the period whose compaction wrote the base version.
    """
    versions = to_table_rows(read_dataset(spark, data_dir, "user_versions"))
    table = open_users_table(spark, allocate_scratch_folder(spark, "users"))
    compaction_commit_nos = []
    for period_condition in build_period_conditions(
        col("ingestion_time"), LOAD_CUTOFFS
    ):
        table.upsert(versions.filter(period_condition))
        compaction = table.compact()
        compaction_commit_nos.append(compaction.commit_no if compaction else 0)
    cleaning.clean(table, keep_versions)
    round_no = array_position(lit(compaction_commit_nos), col("commit_no")).cast("int")
    retained_versions = cleaning.stored_base_versions(table)
    return retained_versions.select(
        *PLACE, round_no.alias("round_no"), "row_count", "is_newest"
    )


RETAINED_VERSIONS_SQL = f"""
    WITH loaded AS (
        SELECT *, 1 + (ingestion_time >= TIMESTAMPTZ '{LOAD_CUTOFFS[0]}')::INT
                    + (ingestion_time >= TIMESTAMPTZ '{LOAD_CUTOFFS[1]}')::INT AS load_no
        FROM user_versions),
    bases AS (
        SELECT {sql.PLACE_LIST}, load_no AS round_no,
               row_number() OVER (PARTITION BY {sql.PLACE_LIST} ORDER BY load_no DESC) AS age
        FROM (SELECT DISTINCT {sql.PLACE_LIST}, load_no FROM loaded))
    SELECT {sql.PLACE_LIST}, round_no, count(DISTINCT id) AS row_count, age = 1 AS is_newest
    FROM bases JOIN loaded USING ({sql.PLACE_LIST})
    WHERE age <= 2 AND load_no <= round_no GROUP BY ALL
"""


def resize_table_files(
    spark: SparkSession, data_dir: str, max_file_bytes: int = MAX_FILE_BYTES
) -> DataFrame:
    """Write the current users with a file size limit and report file sizes per partition.

    Oversized files limit parallelism and small files slow every scan. After resizing, no file
    exceeds the limit, and each partition has at most ``1 + total_bytes / (max_file_bytes / 2)`` files.
    """
    table = create_users_table(spark, data_dir)
    file_sizes = resize_files(table, max_file_bytes)
    users = table.snapshot().read_optimized()
    latest_versions = users.groupBy(*PLACE).agg(
        F.max("version_id").alias("newest_version")
    )
    return file_sizes.join(latest_versions, list(PLACE)).select(
        *PLACE,
        "row_count",
        "newest_version",
        "file_count",
        "total_bytes",
        "largest_file_bytes",
    )


def bucket_user_table(
    spark: SparkSession, data_dir: str, num_buckets: int = DEFAULT_NUM_BUCKETS
) -> DataFrame:
    """Write the current users partitioned by location and hash-bucketed by id, then read them back.

    The bucket is computed from the id alone, so a lookup reads only one bucket's files in each
    partition.
    """
    users = get_current_rows(read_dataset(spark, data_dir, "user_versions"))
    bucketed = BucketedUsers.write(
        users, allocate_scratch_folder(spark, "buckets"), num_buckets
    )
    return bucketed.read().select(*USER_KEY, "version_id", "bucket_no")


def maintain_bucketed_table(
    spark: SparkSession,
    data_dir: str,
    num_buckets: int = DEFAULT_NUM_BUCKETS,
    max_file_bytes: int = MAX_FILE_BYTES,
) -> DataFrame:
    """Load, upsert and compact a table while preserving its bucketing and file size limit.

    Returns each row with its bucket and file. Compaction processes only the buckets that received
    rows and these are flagged ``rewritten``. All others keep their files from the initial load.
    """
    settings = TableSettings(buckets=num_buckets, max_file_bytes=max_file_bytes)
    table = create_users_table(spark, data_dir, settings=settings)
    initial_write = table.journal.head().write
    upsert_updates(table, read_dataset(spark, data_dir, "user_updates"))
    users = table.snapshot(table.compact()).base_files()
    is_rewritten = (~col("write").eqNullSafe(initial_write)).alias("rewritten")
    return users.select(
        *USER_KEY,
        "email",
        "ingestion_time",
        "bucket_no",
        "file_path",
        "file_bytes",
        is_rewritten,
    )


def zorder_rewrite(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = PLACE
) -> DataFrame:
    """Write the current users Z-ordered by ``columns`` to enable data skipping on any of them.

    The output is unpartitioned. ``z_value`` interleaves the bits of the column values' ranks, and
    the files, numbered by ``file_no``, hold consecutive ``z_value`` ranges.
    """
    versions = read_dataset(spark, data_dir, "user_versions")
    users = get_current_rows(versions)
    output_dir = allocate_scratch_folder(spark, "z-order")
    # Deduplication preserves every key, so key column values can come from the raw versions.
    value_source = versions if set(columns) <= set(USER_KEY) else users
    z_ordered = clustering.write_z_ordered(
        users, columns, USER_KEY, output_dir, values=value_source
    )
    return z_ordered.select(*USER_KEY, "version_id", "z_value", "file_no")


def cluster_for_range_reads(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = RANGE_COLUMNS,
    num_slices: int = RANGE_SLICES,
) -> DataFrame:
    """Write the current users clustered by the high-cardinality ``columns``.

    A linear sort would only help range filters on the first column. Equal slices of a Z-order curve
    keep every column's range narrow, so Parquet statistics prune most slices for any of them.
    """
    versions = read_dataset(spark, data_dir, "user_versions")
    output_dir = allocate_scratch_folder(spark, "slices")
    with materialized(get_current_rows(versions), "users") as users:
        clustered = clustering.write_clustered(
            users, columns, USER_KEY, output_dir, num_slices
        )
    return clustered.select(*USER_KEY, *columns, "slice_no")


def file_column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the column stats index: min, max and null count per file and indexed column.

    Readers can use the index to skip files without opening them. In the stored versions, a file
    is the set of rows written to one partition by one commit.
    """
    versions = read_dataset(spark, data_dir, "user_versions")
    return statistics.write_column_stats(
        versions, _FILE_KEY, allocate_scratch_folder(spark, "stats")
    )


COLUMN_STATS_SQL = " UNION ALL ".join(
    f"""SELECT commit_id, {sql.PLACE_LIST}, '{name}' AS column_name, min({name}) AS min_value,
               max({name}) AS max_value, count(*) - count({name}) AS null_count,
               count(*) AS row_count
        FROM user_versions GROUP BY ALL"""
    for name in statistics.INDEXED_COLUMNS
)


def keep_column_stats_on_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, upsert and compact a table that collects column stats on write, and summarize them.

    Each write commits the statistics for its new files, so the index is never stale. The summary
    has one row per write, partition and indexed column, and does not read any data files.
    """
    settings = TableSettings(indexed_columns=statistics.INDEXED_COLUMNS)
    table = create_table_with_pending_versions(spark, data_dir, settings)
    changes = table.journal.head().changes
    compacted = table.snapshot(table.compact())
    commit_kinds = table.journal.history().select(
        "write", col("commit_kind").alias("write_name")
    )
    return (
        read_saved_stats(compacted, compacted.commit.bases + changes)
        .join(commit_kinds.replace("delta", "upsert", "write_name"), "write")
        .groupBy("write_name", *PLACE, "column_name")
        .agg(
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            F.sum("null_count").alias("null_count"),
            F.sum("row_count").alias("row_count"),
            count("*").alias("file_count"),
        )
    )


# Omits file_count, which depends on how Spark splits the output.
WRITTEN_RANGES_SQL = f"""
    WITH upserted AS {sql.PENDING},
    written AS (
        SELECT 'load' AS write_name, * FROM {sql.COMPACTED}
        UNION ALL SELECT 'upsert', * FROM upserted
        UNION ALL SELECT 'compaction', *
                  FROM {sql.CURRENT} SEMI JOIN upserted USING ({sql.PLACE_LIST}))
""" + " UNION ALL ".join(
    f"""SELECT write_name, {sql.PLACE_LIST}, '{name}' AS column_name, min({name}) AS min_value,
               max({name}) AS max_value, count(*) - count({name}) AS null_count,
               count(*) AS row_count
        FROM written GROUP BY ALL"""
    for name in statistics.INDEXED_COLUMNS
)


def skip_files_by_stats(
    spark: SparkSession, data_dir: str, low: str = FROM_NAME, high: str = TO_NAME
) -> DataFrame:
    """Return the candidate files for a first-name range scan, with the match count for each.

    The range is ``low`` (inclusive) to ``high`` (exclusive). Files are pruned using only the saved
    statistics, so a ``match_count`` of 0 indicates a false positive.
    """
    versions = read_dataset(spark, data_dir, "user_versions")
    stats_dir = allocate_scratch_folder(spark, "stats")
    stats = statistics.write_column_stats(versions, _FILE_KEY, stats_dir, ["firstname"])
    return statistics.count_range_matches(
        versions, stats, _FILE_KEY, "firstname", low, high
    )


CANDIDATE_FILES_SQL = f"""
    SELECT commit_id, {sql.PLACE_LIST}, min(firstname) AS min_value, max(firstname) AS max_value,
           count(*) AS row_count,
           count(*) FILTER (firstname >= '{FROM_NAME}' AND firstname < '{TO_NAME}')
               AS match_count
    FROM user_versions GROUP BY ALL
    HAVING min_value < '{TO_NAME}' AND max_value >= '{FROM_NAME}'
"""


def search_users_by_name(
    spark: SparkSession, data_dir: str, low: str = FROM_NAME, high: str = TO_NAME
) -> DataFrame:
    """Write an indexed copy of the current users clustered by first name, and scan a name range.

    The range is ``low`` (inclusive) to ``high`` (exclusive). Parquet files pruned by the saved
    statistics are never opened.
    """
    snapshot = create_users_table(spark, data_dir).snapshot()
    clustered = statistics.create_range_clustered_copy(
        snapshot, "firstname", allocate_scratch_folder(spark, "names")
    ).snapshot()
    matched_users = statistics.scan_base_range(
        clustered, read_saved_stats(clustered), "firstname", low, high
    )
    return matched_users.select(*USER_KEY, "firstname", "lastname", "email")


USERS_BY_NAME_SQL = f"""
    SELECT {sql.KEY}, firstname, lastname, email FROM {sql.CURRENT}
    WHERE firstname >= '{FROM_NAME}' AND firstname < '{TO_NAME}'
"""


def bloom_candidate_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and probe per-partition Bloom filters to find candidate partitions for incoming ids.

    The filters use a few bytes per id and avoid a full table scan. There are no false negatives,
    and the false positive rate is about 1 in 10,000.
    """
    versions = read_dataset(spark, data_dir, "user_versions")
    bloom_filters = write_filters(
        versions, PLACE, "id", allocate_scratch_folder(spark, "filters")
    )
    return probe_filters(
        bloom_filters, PLACE, read_dataset(spark, data_dir, "user_updates"), "id"
    )
