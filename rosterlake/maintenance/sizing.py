"""One-off resizing of a table's base files to fit a size limit."""

from pyspark.sql import DataFrame

from rosterlake.table.keyed import KeyedTable
from rosterlake.table.settings import MAX_FILE_BYTES
from rosterlake.table.sizes import fit_files, compute_file_stats
from rosterlake.table.snapshot import Snapshot


def resize_files(table: KeyedTable, max_file_bytes: int = MAX_FILE_BYTES) -> DataFrame:
    """Compact the table, then rewrite only the partitions with oversized or too many files.

    Returns file statistics for all partitions. To limit later writes as well, configure the table.
    """
    if max_file_bytes < 1:
        raise ValueError(f"the file size limit must be positive, not {max_file_bytes}")

    def rewrite(snapshot: Snapshot, df: DataFrame) -> Snapshot:
        return table.snapshot(table.rewrite(snapshot.commit, df))

    resized_snapshot = fit_files(
        table.snapshot(table.compact()), max_file_bytes, rewrite
    )
    return compute_file_stats(resized_snapshot).drop("partition_folder")
