"""Compaction policies and reporting for tables written by a stream."""

import math
from collections import defaultdict
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from rosterlake.maintenance.cleaning import KEEP_VERSIONS, clean
from rosterlake.schemas import LONG, STRING, schema_of
from rosterlake.sources.datasets import create_local_dataframe
from rosterlake.table.journal import Commit, rows_by_partition
from rosterlake.table.keyed import KeyedTable

WRITES_PER_MERGE = 8

_BASE_ROW_COUNT_SCHEMA = schema_of(partition_folder=STRING, rows_before=LONG)


@dataclass(frozen=True)
class MaintenancePolicy:
    """A policy for compacting and cleaning between micro-batches.

    A partition is due once its changes have been pending for ``min_commits`` commits and reach
    ``change_share`` of its base row count. If ``max_commits`` is set, all pending partitions are
    due after that many commits. Between compactions, pending writes of similar size are merged
    (size-tiered), which keeps their count logarithmic.
    """

    min_commits: int
    max_commits: int | None = None
    change_share: float = 0.25
    keep_versions: int = KEEP_VERSIONS

    def due_partitions(self, head: Commit) -> set[str]:
        """Return the partitions that are due for compaction as of ``head``."""
        commit_count = len(head.changes)
        if commit_count >= (self.max_commits or math.inf):
            return head.pending_partitions()
        eligible = rows_by_partition(
            head.changes[: max(commit_count - self.min_commits + 1, 0)]
        )
        pending_rows = rows_by_partition(head.changes)
        base_rows = rows_by_partition(head.newest_bases())
        return {
            name
            for name in eligible
            if pending_rows[name] >= self.change_share * base_rows[name]
        }

    def run(self, table: KeyedTable) -> None:
        """Compact due partitions, add buckets if existing ones are full, and merge pending writes.

        Cleaning runs first, so replaced files are retained for one cycle to let readers finish.
        """
        head = table.journal.head()
        due_partitions = self.due_partitions(head)
        if not due_partitions and not _select_writes_to_merge(head):
            return
        clean(table, self.keep_versions)
        if compaction := table.compact(due_partitions):
            _grow_buckets(table, compaction)
        table.merge_changes(_select_writes_to_merge(table.journal.head()))


# Bounds write amplification: rewrites are proportional to incoming rows, regardless of table size.
PROPORTIONAL_POLICY = MaintenancePolicy(min_commits=2)
# A less frequent variant for tables that can tolerate a stale read-optimized view.
INFREQUENT_POLICY = MaintenancePolicy(min_commits=8)
# Keeps the read-optimized view at most one batch behind, at the cost of frequent rewrites.
EVERY_SECOND_COMMIT_POLICY = MaintenancePolicy(min_commits=2, max_commits=2)


def compact_with_report(table: KeyedTable) -> DataFrame:
    """Compact ``table`` and return per-partition row counts from before and after compaction.

    ``pending_rows`` counts incoming changes before deduplication, and ``replaced_rows`` counts the
    base rows that those changes superseded.
    """
    before = table.snapshot()
    after = table.snapshot(table.compact())
    partition_columns = [*before.levels, "partition_folder"]
    base_rows = rows_by_partition(before.commit.newest_bases()).items()
    pending_stats = (
        before.change_files()
        .groupBy(*partition_columns)
        .agg(
            F.sum("input_rows").alias("pending_rows"),
            F.min("commit_no").alias("first_pending"),
        )
    )
    # Rows keep their commit number, so unchanged rows can be identified without joining on keys.
    is_unchanged = coalesce(col("commit_no") < col("first_pending"), lit(True))
    return (
        after.base_files()
        .groupBy(*partition_columns, "commit_no")
        .agg(count("*").alias("row_count"))
        .join(pending_stats, partition_columns, "full")
        .groupBy(*partition_columns, "pending_rows")
        .agg(
            F.sum("row_count").alias("rows_after"),
            F.sum(when(is_unchanged, col("row_count"))).alias("survivors"),
        )
        .join(
            create_local_dataframe(table.spark, _BASE_ROW_COUNT_SCHEMA, base_rows),
            "partition_folder",
            "left",
        )
        .fillna(0)
        .select(
            *before.levels,
            "rows_before",
            "pending_rows",
            "rows_after",
            (col("rows_before") - col("survivors")).alias("replaced_rows"),
            (col("pending_rows") > 0).alias("rewritten"),
        )
    )


def _grow_buckets(table: KeyedTable, head: Commit) -> None:
    settings = head.settings
    row_counts = rows_by_partition(head.newest_bases())
    if (
        settings.rows_per_bucket
        and row_counts.total() > len(row_counts) * settings.rows_per_bucket
    ):
        doublings = math.ceil(
            math.log2(row_counts.total() / len(row_counts) / settings.rows_per_bucket)
        )
        table.configure(replace(settings, buckets=settings.buckets << doublings))


def _select_writes_to_merge(head: Commit) -> list[str]:
    """Return the names of the pending writes in the first size tier that has enough to merge."""
    writes_by_tier = defaultdict(list)
    for write in head.changes:
        writes_by_tier[int(math.log(write.rows, WRITES_PER_MERGE))].append(write.name)
    return next(
        (names for names in writes_by_tier.values() if len(names) >= WRITES_PER_MERGE),
        [],
    )
