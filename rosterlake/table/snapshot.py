"""Read a keyed table as of a given commit."""

from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from rosterlake.operators.narrowing import prefilter_by_keys, split_by_keys
from rosterlake.schemas import INT, STRING
from rosterlake.session import estimate_rows_per_task
from rosterlake.sources.partitioned import (
    repartition_by_size,
    partition_folder,
    partition_folder_from_file,
    read_partitions,
)
from rosterlake.table.journal import Commit, Write, restrict, rows_by_partition
from rosterlake.table.layout import TableLayout
from rosterlake.table.settings import BUCKET_COLUMN, MAX_FILE_BYTES, compute_bucket

# At or above this base-to-change row ratio, scanning the base twice is cheaper than shuffling it.
_SPLIT_RATIO = 10


class CurrentWrites(NamedTuple):
    """Inputs of the real-time view, split into single-write partitions and those to be merged."""

    uncontested: list[Write]
    contested_bases: list[Write]
    contested_changes: list[Write]


@dataclass(frozen=True)
class Snapshot:
    """The state of a table as of one commit. Later commits are not visible.

    The read-optimized and real-time views have the layout's stored columns and ``first_commit_no``.
    """

    spark: SparkSession
    folder: str
    layout: TableLayout
    commit: Commit

    @property
    def data_folder(self) -> str:
        """The folder containing the table's data files."""
        return f"{self.folder}/data"

    @property
    def index_folder(self) -> str:
        """The folder containing the per-file statistics."""
        return f"{self.folder}/index"

    @property
    def levels(self) -> tuple[str, ...]:
        """The partition columns of a write, including the bucket column if bucketed."""
        return self.layout.partition_by + (
            (BUCKET_COLUMN,) if self.commit.settings.buckets else ()
        )

    @property
    def task_bytes(self) -> int:
        """The default shuffle bytes per write task. The output file is somewhat smaller."""
        return self.commit.settings.max_file_bytes or MAX_FILE_BYTES

    @property
    def task_rows(self) -> int:
        """The estimated number of stored rows per write task."""
        return estimate_rows_per_task(
            self.spark, self.layout.stored_schema, self.task_bytes
        )

    def read_optimized(self) -> DataFrame:
        """Scan only the compacted base, excluding pending changes."""
        return self._stored(self.commit.newest_bases())

    def realtime(
        self, *, single_scan: bool = False, for_writing: bool = False
    ) -> DataFrame:
        """Return the base merged with the pending changes.

        Only rows that may share a key are shuffled. Single-write partitions bypass the merge, as
        does most of the base when there are few changes. Splitting off those base rows requires a
        scan of all pending keys, which :meth:`under` prunes but a downstream filter cannot. With
        ``single_scan`` they are merged too, and filters prune every scan.

        A write has to shuffle every row by partition folder. With ``for_writing``, a large change
        set is merged with the base in that same shuffle, avoiding an extra one.
        """
        passthrough, bases, changes = self.current_writes()
        if not changes:
            df = self._stored(passthrough)
        elif for_writing and not _has_few_changes(changes, bases):
            df = self._merged_by_folder(passthrough + bases + changes)
        else:
            df = self._stored(passthrough).union(
                self._merged(bases, changes, single_scan)
            )
        return df.filter(~col("is_deleted"))

    def realtime_for(self, keys_df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
        """Return a superset of the real-time rows that match ``keys_df`` on ``key_columns``.

        ``key_columns`` is some or all of the table's key. The result may include unmatched rows.
        For a bucketed table, only the buckets of the requested keys are read.
        """
        commit = self._in_buckets_of(keys_df.select(*key_columns)).commit
        df = self._stored(commit.newest_bases() + commit.changes)
        if commit.bases or commit.changes:
            df = prefilter_by_keys(df, keys_df, key_columns)
        if commit.changes:
            df = self.layout.merge(df)
        return df.filter(~col("is_deleted"))

    def base_files(self) -> DataFrame:
        """Return the rows of the current base, with the same columns as :meth:`scan`."""
        return self.scan(self.commit.newest_bases())

    def change_files(self) -> DataFrame:
        """Return the unmerged pending changes, with the same columns as :meth:`scan`."""
        return self.scan(self.commit.changes)

    def under(self, *values: str) -> "Snapshot":
        """Prune to partitions whose leading columns equal ``values``, without listing the rest."""
        partition_spec = dict(
            zip(self.layout.partition_by[: len(values)], values, strict=True)
        )
        prefix = f"{partition_folder(partition_spec)}/".lstrip("/")
        return self._restricted(lambda partition: f"{partition}/".startswith(prefix))

    def within(self, partitions: Collection[str]) -> "Snapshot":
        """Prune the snapshot to the given partition or bucket folders."""
        return self._restricted(
            lambda name: name in partitions
            or name.partition(f"/{BUCKET_COLUMN}=")[0] in partitions
        )

    def current_writes(self) -> CurrentWrites:
        """Split the latest bases and pending changes by whether their partitions need merging."""
        bases = self.commit.newest_bases()
        changes = self.commit.changes
        write_counts = Counter(
            name for write in bases + changes for name in write.partitions
        )
        return CurrentWrites(
            restrict(bases + changes, lambda partition: write_counts[partition] == 1),
            restrict(bases, lambda partition: write_counts[partition] > 1),
            restrict(changes, lambda partition: write_counts[partition] > 1),
        )

    def scan(self, writes: Sequence[Write]) -> DataFrame:
        """Read the given writes in a single scan.

        Each row includes ``write``, ``partition_folder``, ``file_path`` and ``file_bytes``, plus
        ``bucket_no`` if the table is bucketed.
        """
        return self.scan_folders(
            [folder for write in writes for folder in write.folders()]
        )

    def scan_folders(self, folders: Sequence[str]) -> DataFrame:
        """Like :meth:`scan`, for a subset of :meth:`Write.folders` or individual files in them."""
        schema = StructType([*self.layout.stored_schema]).add("write", STRING)
        if self.commit.settings.buckets:
            schema.add(BUCKET_COLUMN, INT)
        df = read_partitions(self.spark, self.data_folder, schema, self.levels, folders)
        return df.select("*", partition_folder_from_file(len(self.levels)))

    def _in_buckets_of(self, keys_df: DataFrame) -> "Snapshot":
        num_buckets = self.commit.settings.buckets or 1
        bucket_key = self.layout.record_key[0]
        if num_buckets == 1 or bucket_key not in keys_df.columns:
            return self
        bucket_rows = (
            keys_df.select(compute_bucket(col(bucket_key), num_buckets))
            .distinct()
            .collect()
        )
        bucket_folders = {
            f"{BUCKET_COLUMN}={bucket_no}" for (bucket_no,) in bucket_rows
        }
        return self._restricted(
            lambda partition: partition.rpartition("/")[2] in bucket_folders
        )

    def _restricted(self, predicate: Callable[[str], bool]) -> "Snapshot":
        bases = restrict(self.commit.bases, predicate)
        changes = restrict(self.commit.changes, predicate)
        return replace(self, commit=replace(self.commit, bases=bases, changes=changes))

    def _stored(self, writes: Sequence[Write]) -> DataFrame:
        first_commit_no = col("commit_no").alias("first_commit_no")
        return self.scan(writes).select(
            *self.layout.stored_schema.names, first_commit_no
        )

    def _merged(
        self, bases: list[Write], changes: list[Write], single_scan: bool
    ) -> DataFrame:
        if single_scan or not _has_few_changes(changes, bases):
            return self.layout.merge(self._stored(bases + changes))
        changes_df = self._stored(changes)
        num_change_rows = sum(write.rows for write in changes)
        candidates_df, unmatched_df = split_by_keys(
            self._stored(bases), changes_df, self.layout.key, num_change_rows
        )
        return unmatched_df.union(self.layout.merge(candidates_df.union(changes_df)))

    def _merged_by_folder(self, writes: list[Write]) -> DataFrame:
        df = self.scan(writes)
        row_counts = rows_by_partition(writes)
        repartitioned_df = repartition_by_size(
            df, "partition_folder", row_counts, self.layout.key, self.task_rows
        )
        return self.layout.merge(repartitioned_df)


def _has_few_changes(changes: list[Write], bases: list[Write]) -> bool:
    return sum(write.rows for write in bases) >= _SPLIT_RATIO * sum(
        write.rows for write in changes
    )
