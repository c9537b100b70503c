"""Write to a keyed, partitioned, merge-on-read table stored as plain Parquet.

::

    <table>/commits/0000000007.json
    <table>/data/write=0000000007-delta-<random>/country=.../state=.../city=.../*.parquet
    <table>/index/0000000007-<random>/*.parquet
    <table>/quarantine/quarantine=0000000007-<random>/*.parquet

An upsert only adds delta files, so its cost scales with the batch, not the table. Committed files
are immutable, and every attempt writes to its own folder. A table supports one writer at a time.
"""

from collections.abc import Collection, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from rosterlake import storage
from rosterlake.table.files import repartition_for_write, write_files
from rosterlake.table.journal import (
    BatchId,
    Commit,
    Journal,
    OffsetRange,
    Write,
    restrict,
)
from rosterlake.table.layout import TableLayout
from rosterlake.table.settings import TableSettings
from rosterlake.table.snapshot import Snapshot


class KeyedTable:
    """A merge-on-read table in ``folder``, created with ``settings`` on its first commit.

    Each write method makes one commit and returns it, or returns ``None`` if it was a no-op.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        layout: TableLayout,
        settings: TableSettings = TableSettings(),
    ):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.quarantine_folder = f"{self.folder}/quarantine"
        self.layout = layout
        self.journal = Journal(spark, f"{self.folder}/commits", settings)

    def snapshot(self, commit: Commit | None = None) -> Snapshot:
        """Return a snapshot of the table as of ``commit``, by default the latest."""
        return Snapshot(
            self.spark, self.folder, self.layout, commit or self.journal.head()
        )

    def quarantined(self) -> DataFrame:
        """Return distinct rows quarantined by completed commits, with their first ``commit_no``."""
        commits = self.journal.history().select("quarantine", "commit_no")
        if not storage.find(self.spark, self.quarantine_folder, "quarantine=*"):
            return commits.select("commit_no").limit(0)
        rows = self.spark.read.option("mergeSchema", "true").parquet(
            self.quarantine_folder
        )
        return (
            rows.join(commits, "quarantine")
            .groupBy(*rows.drop("quarantine").columns)
            .agg(F.min("commit_no").alias("commit_no"))
        )

    def configure(self, settings: TableSettings) -> Commit | None:
        """Apply new table settings and compact any existing rows into new base files."""
        snapshot = self.snapshot()
        if snapshot.commit.commit_no and settings == snapshot.commit.settings:
            return None
        head = replace(snapshot.commit, settings=settings)
        write, _ = write_files(self.snapshot(head), "base", snapshot.realtime())
        commit_fields = {
            "bases": [write] if write.rows else [],
            "changes": [],
            **_summarize_write(write),
        }
        return self.journal.append(head.successor("configure", **commit_fields))

    def load(
        self,
        rows: DataFrame,
        *,
        rejects: DataFrame | None = None,
        order_by: Sequence[str] | None = None,
    ) -> Commit | None:
        """Bulk load an empty table, writing directly to base files.

        ``order_by`` overrides the table's ordering columns when deduplicating the input by key.
        Without it, keys are counted first so that the merge and the write share a single shuffle.
        """
        head = self.journal.head()
        if head.bases or head.changes:
            raise ValueError(
                f"{self.folder} already holds rows; upsert into it instead"
            )
        if not order_by:
            rows = repartition_for_write(self.snapshot(head), rows)
        precombined_df = self.layout.precombine(rows, order_by or self.layout.order_by)
        return self._commit_rows(head, "load", precombined_df, rejects)

    def upsert(
        self,
        rows: DataFrame,
        *,
        deletes: DataFrame | None = None,
        rejects: DataFrame | None = None,
        batch: BatchId | None = None,
        offsets: Sequence[OffsetRange] = (),
    ) -> Commit | None:
        """Atomically upsert ``rows``, delete the rows in ``deletes`` and quarantine ``rejects``.

        ``deletes`` needs only the key and ordering columns of the stored rows. A ``batch`` that is
        already committed is skipped.
        """
        head = self.journal.head()
        if head.includes(batch):
            return None
        changes = self._changes(rows.select(*self.layout.schema.names), deletes)
        return self._commit_rows(head, "delta", changes, rejects, batch, offsets)

    def upsert_globally(
        self,
        rows: DataFrame,
        *,
        rejects: DataFrame | None = None,
        batch: BatchId | None = None,
        offsets: Sequence[OffsetRange] = (),
    ) -> Commit | None:
        """Like :meth:`upsert`, but the same commit deletes moved records from their old partitions.

        Finding the old partitions requires a scan of the key and ordering columns. In a bucketed
        table, only the buckets of the incoming rows are scanned.
        """
        head, layout = self.journal.head(), self.layout
        if head.includes(batch):
            return None
        global_layout = replace(layout, partition_by=())
        precombined_df = global_layout.precombine(
            rows.select(*layout.schema.names), layout.order_by
        )
        with storage.materialized(precombined_df, "global-upsert") as incoming_df:
            existing_df = self.snapshot(head).realtime_for(
                incoming_df, layout.record_key
            )
            matched_df = existing_df.join(
                incoming_df.select(*layout.record_key), list(layout.record_key)
            )
            new_versions = incoming_df.withColumn("commit_no", lit(head.commit_no + 1))
            all_versions = new_versions.unionByName(
                matched_df, allowMissingColumns=True
            )
            changes = self._changes(
                incoming_df, deletes=layout.left_behind(all_versions)
            )
            return self._commit_rows(head, "delta", changes, rejects, batch, offsets)

    def record_failure(
        self, batch: BatchId, error: str, offsets: Sequence[OffsetRange]
    ) -> Commit:
        """Record a failed batch in the commit history without changing the table's data."""
        rows_in = sum(offset_range.messages for offset_range in offsets)
        commit_fields = {
            "outcome": "failed",
            "error": error,
            "rows_in": rows_in,
            "offsets": list(offsets),
        }
        return self.journal.append(
            self.journal.head().successor("delta", batch, **commit_fields)
        )

    def compact(self, partitions: Collection[str] | None = None) -> Commit | None:
        """Compact pending changes into new base files, optionally only for ``partitions``.

        Other partitions keep their files, and earlier snapshots stay readable until cleanup.
        """
        head = self.journal.head()
        target_partitions = head.pending_partitions()
        if partitions is not None:
            target_partitions &= set(partitions)
        if not target_partitions:
            return None
        snapshot = self.snapshot(head)
        write, _ = write_files(
            snapshot,
            "base",
            snapshot.within(target_partitions).realtime(for_writing=True),
        )
        empty_partitions = target_partitions - set(write.partitions)
        bases = restrict(
            [*head.bases, write], lambda name: name not in empty_partitions
        )
        changes = restrict(head.changes, lambda name: name not in target_partitions)
        commit_fields = {"bases": bases, "changes": changes, **_summarize_write(write)}
        return self.journal.append(head.successor("compaction", **commit_fields))

    def merge_changes(self, write_names: Collection[str]) -> Commit | None:
        """Merge the named pending delta writes into one. Base files and views are unchanged."""
        head = self.journal.head()
        selected_writes = [write for write in head.changes if write.name in write_names]
        if len(selected_writes) < 2:
            return None
        snapshot = self.snapshot(head)
        merged, _ = write_files(
            snapshot, "delta", self.layout.merge(snapshot.scan(selected_writes))
        )
        changes = [
            *(write for write in head.changes if write.name not in write_names),
            merged,
        ]
        return self.journal.append(
            head.successor("merge", changes=changes, **_summarize_write(merged))
        )

    def rewrite(self, head: Commit, rows: DataFrame) -> Commit:
        """Rewrite whole base partitions of ``head``, writing one file per task and partition."""
        write, _ = write_files(self.snapshot(head), "base", rows, gather=False)
        commit_fields = {
            "bases": [*head.bases, write] if write.rows else head.bases,
            **_summarize_write(write),
        }
        return self.journal.append(head.successor("rewrite", **commit_fields))

    def _changes(self, rows: DataFrame, deletes: DataFrame | None) -> DataFrame:
        """Return one change per key. A tombstone supersedes its source row and older versions."""
        layout = self.layout
        if deletes is not None:
            if layout.combine:
                raise ValueError("rows cannot be deleted from a table of tallies")
            tombstones = deletes.select(*layout.key, *layout.order_by)
            tombstones = tombstones.withColumns(
                {"input_rows": lit(0), "is_deleted": lit(True)}
            )
            rows = rows.unionByName(tombstones, allowMissingColumns=True)
            rows = rows.fillna({"input_rows": 1, "is_deleted": False})
        return layout.precombine(rows, layout.order_by)

    def _commit_rows(
        self,
        head: Commit,
        kind: str,
        precombined_df: DataFrame,
        rejects: DataFrame | None,
        batch: BatchId | None = None,
        offsets: Sequence[OffsetRange] = (),
    ) -> Commit | None:
        rows = precombined_df.withColumn("commit_no", lit(head.commit_no + 1))
        file_kind = "base" if kind == "load" else "delta"
        # The two jobs are independent; run them concurrently so quarantining adds no batch latency.
        with ThreadPoolExecutor(max_workers=1) as pool:
            write_rejects = inheritable_thread_target(self.spark)(self._quarantine)
            quarantine_future = pool.submit(write_rejects, head, rejects)
            write, accepted_count = write_files(self.snapshot(head), file_kind, rows)
        quarantine_name, quarantined_count = quarantine_future.result()
        if not write.rows and not quarantined_count:
            return None
        commit_fields = {
            "quarantine": quarantine_name,
            "rows_quarantined": quarantined_count,
            "offsets": list(offsets),
            "touched": list(write.partitions),
        }
        if not write.rows:
            kind = "quarantine"
        elif kind == "load":
            commit_fields |= {"bases": [write], **_summarize_write(write)}
        else:
            commit_fields |= {
                "changes": [*head.changes, write],
                **_summarize_write(write),
            }
        commit = head.successor(
            kind, batch, rows_in=accepted_count + quarantined_count, **commit_fields
        )
        return self.journal.append(commit)

    def _quarantine(
        self, head: Commit, rejects: DataFrame | None
    ) -> tuple[str | None, int]:
        """Write ``rejects`` for the commit after ``head``; return the folder name and row count."""
        if rejects is None:
            return None, 0
        folder = storage.allocate_folder_path(
            self.quarantine_folder, f"quarantine={head.commit_no + 1:010d}"
        )
        metrics = Observation()
        rejects.hint("rebalance").observe(
            metrics, count("*").alias("rows")
        ).write.parquet(folder)
        if not metrics.get["rows"]:
            storage.remove_if_owned(self.spark, folder)
            return None, 0
        return folder.rpartition("=")[2], metrics.get["rows"]


def _summarize_write(write: Write) -> dict:
    return {
        "write": write.name,
        "rows_written": write.rows,
        "partitions_written": len(write.partitions),
    }
