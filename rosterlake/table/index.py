"""Per-file column statistics (min, max and null count) for a table's indexed columns."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    format_string,
    inline,
    lit,
    struct,
    substring_index,
)

from rosterlake import storage
from rosterlake.schemas import STRING, schema_of
from rosterlake.sources.datasets import create_local_dataframe
from rosterlake.table.journal import Write
from rosterlake.table.snapshot import Snapshot


def compute_column_stats(
    rows: DataFrame, file_key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute stats per file and string column in one pass. ``file_key`` identifies a row's file."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            F.min(name).alias("min_value"),
            F.max(name).alias("max_value"),
            count_if(col(name).isNull()).alias("null_count"),
            count("*").alias("row_count"),
        )
        for name in columns
    ]
    file_stats = rows.groupBy(*file_key).agg(array(*column_stats).alias("summaries"))
    return file_stats.select(*file_key, inline("summaries"))


def scan_stats(
    snapshot: Snapshot, writes: Sequence[Write], columns: Sequence[str]
) -> DataFrame:
    """Scan ``writes`` and return their stats with the partition, ``folder`` and ``file_name``."""
    file_key = [*snapshot.levels, "write", "partition_folder", "file_path"]
    path_columns = {
        "folder": format_string("write=%s/%s", "write", "partition_folder"),
        "file_name": substring_index("file_path", "/", -1),
    }
    stats = compute_column_stats(snapshot.scan(writes), file_key, columns)
    return stats.withColumns(path_columns).drop("partition_folder", "file_path")


def save_stats(snapshot: Snapshot, write: Write, stats: DataFrame) -> Write:
    """Save a write's stats. They become visible once a commit references the returned write."""
    folder = storage.allocate_folder_path(
        snapshot.index_folder, f"{snapshot.commit.commit_no + 1:010d}"
    )
    stats.write.parquet(folder)
    return replace(write, index=folder.rpartition("/")[2])


def read_saved_stats(
    snapshot: Snapshot, writes: Sequence[Write] | None = None
) -> DataFrame:
    """Read saved stats for only the files in ``writes``, by default those of the real-time view."""
    commit = snapshot.commit
    if not commit.settings.indexed_columns:
        raise ValueError(f"the table in {snapshot.folder} has no indexed columns")
    if writes is None:
        writes = commit.newest_bases() + commit.changes
    if not writes:
        return scan_stats(snapshot, [], commit.settings.indexed_columns)
    paths = [f"{snapshot.index_folder}/{write.index}" for write in writes]
    folders = [(folder,) for write in writes for folder in write.folders()]
    referenced_folders = create_local_dataframe(
        snapshot.spark, schema_of(folder=STRING), folders
    )
    return snapshot.spark.read.parquet(*paths).join(
        referenced_folders, "folder", "left_semi"
    )
