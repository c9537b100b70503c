"""Keep files below a size limit without creating unnecessary small files."""

import math
from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, xxhash64

from rosterlake.schemas import INT, STRING, schema_of
from rosterlake.sources.datasets import create_local_dataframe
from rosterlake.table.snapshot import Snapshot

# Target file size as a fraction of the limit. Compression is known only after writing, so retries
# leave more headroom. Staying above 0.5 ensures that a partition never has too many files.
_FILL_FACTOR_BY_PASS = (0.85, 0.75, 0.65, 0.55, 0.55, 0.55)
_FILE_PLAN_SCHEMA = schema_of(partition_folder=STRING, files=INT, first_file=INT)


def compute_file_stats(snapshot: Snapshot) -> DataFrame:
    """Return the row count, file count, total size and largest file size per base partition."""
    partition_columns = [*snapshot.levels, "partition_folder"]
    files_df = (
        snapshot.base_files()
        .groupBy(*partition_columns, "file_path", "file_bytes")
        .count()
    )
    return files_df.groupBy(*partition_columns).agg(
        F.sum("count").alias("row_count"),
        count("*").alias("file_count"),
        F.sum("file_bytes").alias("total_bytes"),
        F.max("file_bytes").alias("largest_file_bytes"),
    )


def fit_files(
    snapshot: Snapshot,
    max_file_bytes: int,
    rewrite: Callable[[Snapshot, DataFrame], Snapshot],
) -> Snapshot:
    """Rewrite base partitions until all are within the file size and file count limits.

    A partition is rewritten if a file exceeds ``max_file_bytes``, or if it has more than one extra
    file per ``max_file_bytes / 2`` of data. ``rewrite`` writes one file per task and partition.
    """
    for pass_no, fill_factor in enumerate(_FILL_FACTOR_BY_PASS):
        if not (to_resize := _find_partitions_to_resize(snapshot, max_file_bytes)):
            return snapshot
        file_counts = {
            name: math.ceil(size / (fill_factor * max_file_bytes))
            for name, size in to_resize.items()
        }
        snapshot = rewrite(
            snapshot, _repartition_evenly(snapshot, file_counts, pass_no)
        )
    if _find_partitions_to_resize(snapshot, max_file_bytes):
        raise ValueError(f"some rows do not fit into files of {max_file_bytes} bytes")
    return snapshot


def _find_partitions_to_resize(
    snapshot: Snapshot, max_file_bytes: int
) -> dict[str, int]:
    has_oversized_file = col("largest_file_bytes") > max_file_bytes
    has_too_many_files = (col("file_count") - 1) * max_file_bytes > 2 * col(
        "total_bytes"
    )
    to_resize_df = compute_file_stats(snapshot).filter(
        has_oversized_file | has_too_many_files
    )
    return dict(to_resize_df.select("partition_folder", "total_bytes").collect())


def _repartition_evenly(
    snapshot: Snapshot, file_counts: dict[str, int], seed: int
) -> DataFrame:
    """Distribute each given partition's rows evenly over as many tasks as its target file count."""
    spark = snapshot.spark
    counts = file_counts.values()
    plan_df = create_local_dataframe(
        spark,
        _FILE_PLAN_SCHEMA,
        zip(file_counts, counts, accumulate(counts, initial=0)),
    )
    num_tasks = min(sum(counts), max(*counts, spark.sparkContext.defaultParallelism))
    file_no = pmod(xxhash64(lit(seed), *snapshot.layout.record_key), "files")
    task_id = pmod(col("first_file") + file_no, lit(num_tasks)).cast("int")
    df = snapshot.within(file_counts).base_files().join(plan_df, "partition_folder")
    return df.repartitionById(num_tasks, task_id)
