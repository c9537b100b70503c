"""Queries that plan table maintenance from a file listing."""

from pyspark.sql import DataFrame, SparkSession

from rosterlake.maintenance import listing
from rosterlake.maintenance.cleaning import KEEP_VERSIONS
from rosterlake.queries import relations as sql
from rosterlake.sources.datasets import read_dataset
from rosterlake.storage import allocate_scratch_folder
from rosterlake.table.catalog import sync_partitions
from rosterlake.table.settings import MAX_FILE_BYTES


def _read_files_and_commits(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    files_df = read_dataset(spark, data_dir, "table_files")
    return files_df, read_dataset(spark, data_dir, "table_commits")


def list_obsolete_files(
    spark: SparkSession, data_dir: str, keep_versions: int = KEEP_VERSIONS
) -> DataFrame:
    """List files eligible for cleanup: superseded versions and files from failed writes.

    A file is superseded if it is older than all of its file group's latest ``keep_versions`` base
    versions. Files from in-flight or unknown commits are excluded. Nothing is deleted.
    """
    return listing.find_obsolete_files(
        *_read_files_and_commits(spark, data_dir), keep_versions
    )


OBSOLETE_FILES_SQL = f"""
    SELECT file_id, partition_path, size_bytes, 'superseded' AS reason
    FROM {sql.COMMITTED_FILES} old
    WHERE (SELECT count(DISTINCT commit_id) FROM {sql.COMMITTED_FILES} new
           WHERE new.file_kind = 'base' AND new.partition_path = old.partition_path
             AND new.group_id = old.group_id AND new.commit_id > old.commit_id) >= 2
    UNION ALL
    SELECT file_id, partition_path, size_bytes, 'failed_write'
    FROM table_files JOIN table_commits USING (commit_id) WHERE outcome = 'failed'
"""


def compaction_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize pending delta files and file groups due for compaction, per partition.

    A delta file is pending if it is committed and newer than its group's base file. A group is due
    once its pending files span at least two commits. Partitions with no backlog are omitted.
    """
    return listing.summarize_pending_changes(*_read_files_and_commits(spark, data_dir))


PENDING_CHANGES_SQL = f"""
    WITH pending AS (
        SELECT *, count(DISTINCT commit_id) OVER (PARTITION BY partition_path, group_id) AS commits
        FROM {sql.COMMITTED_FILES} delta
        WHERE file_kind = 'delta' AND group_id IS NOT NULL AND NOT EXISTS (
            SELECT 1 FROM {sql.COMMITTED_FILES} base
            WHERE base.file_kind = 'base' AND base.partition_path = delta.partition_path
              AND base.group_id = delta.group_id AND base.commit_id >= delta.commit_id))
    SELECT partition_path, count(DISTINCT group_id) AS pending_groups,
           count(DISTINCT group_id) FILTER (commits >= 2) AS due_groups, count(*) AS pending_files,
           sum(size_bytes)::BIGINT AS pending_bytes, min(modified_at) AS oldest_pending
    FROM pending GROUP BY partition_path
"""


def plan_small_file_merges(
    spark: SparkSession, data_dir: str, max_file_bytes: int = MAX_FILE_BYTES
) -> DataFrame:
    """Plan how to bin-pack each partition's small base files within ``max_file_bytes``.

    Each active file below the limit is assigned to a target, identified by its lowest ``file_id``.
    No two targets in a partition can be combined without exceeding the limit.
    """
    return listing.plan_merges(
        *_read_files_and_commits(spark, data_dir), max_file_bytes
    )


def sync_catalog_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover partitions from paths, save valid ones for the catalog and flag invalid ones.

    Partitions missing from the catalog are invisible to SQL. Returns one row per directory with
    committed files. A path is valid if it has three levels, none in Hive-style ``name=value`` form.
    """
    partitions_df = listing.list_partitions(*_read_files_and_commits(spark, data_dir))
    sync_partitions(partitions_df, allocate_scratch_folder(spark, "partition-list"))
    return partitions_df


LISTED_PARTITIONS_SQL = f"""
    SELECT partition_path, len(levels) = 3 AND NOT contains(partition_path, '=') AS is_valid,
           if(is_valid, levels[1], NULL) AS country, if(is_valid, levels[2], NULL) AS state,
           if(is_valid, levels[3], NULL) AS city, * EXCLUDE (partition_path, levels)
    FROM (SELECT partition_path, string_split(partition_path, '/') AS levels,
                 count(*) AS file_count, sum(size_bytes)::BIGINT AS total_bytes,
                 min(commit_id) AS first_commit_id, max(commit_id) AS last_commit_id
          FROM {sql.COMMITTED_FILES} GROUP BY ALL)
"""
