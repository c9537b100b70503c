"""Per-file column statistics, and range queries that use them for data skipping."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, count, when

from rosterlake.session import get_shuffle_partitions
from rosterlake.sources.outputs import replace_table
from rosterlake.table.index import compute_column_stats, scan_stats
from rosterlake.table.keyed import KeyedTable
from rosterlake.table.settings import TableSettings
from rosterlake.table.snapshot import Snapshot

INDEXED_COLUMNS = ("firstname", "email", "country", "state", "city")


def write_column_stats(
    df: DataFrame,
    file_key: Sequence[str],
    folder: str,
    columns: Sequence[str] = INDEXED_COLUMNS,
) -> DataFrame:
    """Write each string column's min, max and null count per file, and return the saved index.

    ``file_key`` lists the columns that identify a row's file. One pass covers all columns.
    """
    return replace_table(compute_column_stats(df, file_key, columns), folder)


def prune_files_by_range(
    stats: DataFrame, column: str, low: str, high: str
) -> DataFrame:
    """Return the index rows for files that may contain a value in ``[low, high)``."""
    candidate_files = stats.filter(
        (col("column_name") == column) & _overlaps(low, high)
    )
    return candidate_files.drop("column_name", "null_count")


def count_range_matches(
    df: DataFrame,
    stats: DataFrame,
    file_key: Sequence[str],
    column: str,
    low: str,
    high: str,
) -> DataFrame:
    """Return the files left after range pruning with ``stats``, each with its ``match_count``."""
    matches = df.filter(_in_range(column, low, high))
    match_counts = matches.groupBy(*file_key).agg(count("*").alias("match_count"))
    candidate_files = prune_files_by_range(stats, column, low, high)
    return candidate_files.join(match_counts, list(file_key), "left").fillna(
        0, ["match_count"]
    )


def index_base_files(snapshot: Snapshot, folder: str) -> DataFrame:
    """Write base file statistics for a table that does not maintain its own index."""
    stats = scan_stats(snapshot, snapshot.commit.newest_bases(), INDEXED_COLUMNS)
    return replace_table(stats, folder)


def create_range_clustered_copy(
    snapshot: Snapshot, column: str, folder: str
) -> KeyedTable:
    """Copy the real-time view to an unpartitioned, indexed table, range-clustered by ``column``.

    The source files are organized by record key, so each spans nearly all values of other columns.
    """
    layout = replace(snapshot.layout, record_key=snapshot.layout.key, partition_by=())
    target = KeyedTable(
        snapshot.spark, folder, layout, TableSettings(indexed_columns=(column,))
    )
    num_partitions = get_shuffle_partitions(snapshot.spark)
    clustered = snapshot.realtime().repartitionByRange(
        num_partitions, column, *layout.key
    )
    target.rewrite(target.journal.head(), clustered)
    return target


def scan_base_range(
    snapshot: Snapshot, stats: DataFrame, column: str, low: str, high: str
) -> DataFrame:
    """Return the base rows whose ``column`` value is in ``[low, high)``.

    Files are pruned using ``stats``. Folders missing from the index are scanned in full, so a stale
    index slows the query but never drops rows.
    """
    candidate_files = collect_list(when(_overlaps(low, high), col("file_name")))
    # Safe to collect: Spark keeps the scan's file list on the driver anyway.
    by_folder = (
        stats.filter(col("column_name") == column)
        .groupBy("folder")
        .agg(candidate_files)
    )
    files_to_scan = dict(by_folder.collect())
    paths = [
        f"{folder}/{name}"
        for write in snapshot.commit.newest_bases()
        for folder in write.folders()
        for name in files_to_scan.get(folder, [""])
    ]
    return snapshot.scan_folders(paths).filter(_in_range(column, low, high))


def _overlaps(low: str, high: str) -> Column:
    return (col("min_value") < high) & (col("max_value") >= low)


def _in_range(column: str, low: str, high: str) -> Column:
    return (col(column) >= low) & (col(column) < high)
