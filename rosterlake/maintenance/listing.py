"""Plan maintenance from a storage listing and the commit history, without accessing table files.

A file group, identified by ``partition_path`` and ``group_id``, holds successive versions of the
same keys: ``base`` files from compactions and ``delta`` files with the changes in between.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from rosterlake import storage
from rosterlake.functions.places import is_partition_path, parse_partition_path
from rosterlake.maintenance.cleaning import KEEP_VERSIONS
from rosterlake.maintenance.compaction import EVERY_SECOND_COMMIT_POLICY
from rosterlake.operators.blocked import BlockedWindow
from rosterlake.operators.latest import newest
from rosterlake.operators.packing import pack
from rosterlake.table.settings import MAX_FILE_BYTES
from rosterlake.table.versions import completed

_FILE_GROUP = ("group_id", "partition_path")


def find_obsolete_files(
    files: DataFrame, commits: DataFrame, keep_versions: int = KEEP_VERSIONS
) -> DataFrame:
    """Return the files that are eligible for deletion, each with a ``reason``.

    The reason is ``failed_write``, or ``superseded`` if the file is older than all of its group's
    latest ``keep_versions`` base versions.
    """
    if keep_versions < 1:
        raise ValueError("at least the current version must be kept")
    group_files = _filter_committed_group_files(files, commits)
    base_versions = (
        group_files.filter(_is_base_file()).select(*_FILE_GROUP, "commit_id").distinct()
    )
    retained = newest(base_versions, _FILE_GROUP, ["commit_id"], keep_versions, "age")
    oldest_retained = retained.filter(col("age") == keep_versions)
    cutoffs = oldest_retained.select(*_FILE_GROUP, col("commit_id").alias("horizon"))
    with_cutoff = group_files.join(
        storage.materialize(cutoffs, "horizons"), list(_FILE_GROUP)
    )
    superseded = with_cutoff.filter(col("commit_id") < col("horizon"))
    failed = files.join(
        commits.filter(col("outcome") == "failed"), "commit_id", "left_semi"
    )
    columns = ("file_id", "partition_path", "size_bytes")
    return superseded.select(*columns, lit("superseded").alias("reason")).union(
        failed.select(*columns, lit("failed_write"))
    )


def summarize_pending_changes(
    files: DataFrame,
    commits: DataFrame,
    min_commits: int = EVERY_SECOND_COMMIT_POLICY.min_commits,
) -> DataFrame:
    """Summarize, per partition, the delta files that are newer than their group's latest base.

    A group is due for compaction when its pending files span at least ``min_commits`` commits.
    """
    # Pre-aggregation limits the window to two rows per commit, regardless of a group's file count.
    group_window = Window.partitionBy(*_FILE_GROUP)
    newest_base = F.max(when(_is_base_file(), col("commit_id"))).over(group_window)
    return (
        _filter_committed_group_files(files, commits)
        .filter(col("file_kind").isin("base", "delta"))
        .groupBy(*_FILE_GROUP, "commit_id", "file_kind")
        .agg(
            count("*").alias("files"),
            F.sum("size_bytes").alias("bytes"),
            F.min("modified_at").alias("oldest"),
        )
        .withColumn("newest_base", newest_base)
        .filter(col("newest_base").isNull() | (col("commit_id") > col("newest_base")))
        .groupBy(*_FILE_GROUP)
        .agg(
            count("*").alias("commits"),
            F.sum("files").alias("files"),
            F.sum("bytes").alias("bytes"),
            F.min("oldest").alias("oldest"),
        )
        .groupBy("partition_path")
        .agg(
            count("*").alias("pending_groups"),
            count_if(col("commits") >= min_commits).alias("due_groups"),
            F.sum("files").alias("pending_files"),
            F.sum("bytes").alias("pending_bytes"),
            F.min("oldest").alias("oldest_pending"),
        )
    )


def plan_merges(
    files: DataFrame, commits: DataFrame, max_file_bytes: int = MAX_FILE_BYTES
) -> DataFrame:
    """Bin-pack each partition's live base files below the size limit into target files.

    Targets stay within the limit, and no two in the same partition would fit into a single file.
    """
    base_files = _filter_committed_group_files(files, commits).filter(_is_base_file())
    group_window = BlockedWindow.by_hash(base_files, _FILE_GROUP, "file_id")
    base_files = group_window.apply(
        base_files, newest_base=group_window.total(F.max("commit_id"), F.max)
    )
    live_files = base_files.filter(col("commit_id") == col("newest_base"))
    small_files = live_files.filter(col("size_bytes") < max_file_bytes)
    columns = ("file_id", "partition_path", "size_bytes")
    items = storage.materialize(
        small_files.select(*columns).toDF("item", "group", "size"), "small-files"
    )
    return pack(items, max_file_bytes).toDF(*columns, "target_id", "target_bytes")


def list_partitions(files: DataFrame, commits: DataFrame) -> DataFrame:
    """Summarize committed files per folder, with its partition values and an ``is_valid`` flag."""
    path = col("partition_path")
    aggregates = {
        "file_count": count("*"),
        "total_bytes": F.sum("size_bytes"),
        "first_commit_id": F.min("commit_id"),
        "last_commit_id": F.max("commit_id"),
    }
    derived_columns = {
        "is_valid": is_partition_path(path),
        **parse_partition_path(path),
    }
    return (
        _filter_committed_files(files, commits)
        .groupBy(path)
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .withColumns(derived_columns)
        .select(path, *derived_columns, *aggregates)
    )


def _filter_committed_files(files: DataFrame, commits: DataFrame) -> DataFrame:
    return files.join(completed(commits), "commit_id", "left_semi")


def _filter_committed_group_files(files: DataFrame, commits: DataFrame) -> DataFrame:
    return _filter_committed_files(files, commits).filter(col("group_id").isNotNull())


def _is_base_file() -> Column:
    return col("file_kind") == "base"
