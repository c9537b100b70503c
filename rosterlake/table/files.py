"""Write the data files for a table's next commit according to the table settings."""

import json
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from rosterlake import storage
from rosterlake.session import ADVISORY_PARTITION_SIZE_CONF, default_setting
from rosterlake.sources import partitioned
from rosterlake.table.index import scan_stats, save_stats
from rosterlake.table.journal import Write
from rosterlake.table.layout import with_input_defaults
from rosterlake.table.settings import BUCKET_COLUMN, compute_bucket
from rosterlake.table.sizes import fit_files
from rosterlake.table.snapshot import Snapshot

# A frequent-items sketch is exact as long as it has a counter for every item.
_MAX_PARTITIONS = 1_000_000
# Above this many rows per key, shuffling each key twice can cost less than shuffling each row once.
_MAX_ROWS_PER_KEY = 2


def write_files(
    snapshot: Snapshot, kind: str, rows: DataFrame, *, gather: bool = True
) -> tuple[Write, int]:
    """Write uncommitted ``base`` or ``delta`` files; return the write and the ``input_rows`` sum.

    If ``gather`` is false, rows are not rebalanced and each task writes one file for every table
    partition in its input.
    """
    spark = snapshot.spark
    settings = snapshot.commit.settings
    prefix = f"write={snapshot.commit.commit_no + 1:010d}-{kind}"
    folder = storage.allocate_folder_path(snapshot.data_folder, prefix)
    rows = _with_bucket(snapshot, rows)
    if gather:
        rows = partitioned.rebalance_partitions(rows, snapshot.levels)
    # Observe metrics in the job's final stage, where Spark counts a retried task only once.
    metrics = Observation()
    _write_partitions(
        snapshot,
        kind,
        rows.observe(metrics, *_build_write_metrics(snapshot.levels)),
        folder,
    )
    write = Write(
        folder.rpartition("=")[2], _count_rows_by_folder(metrics.get, snapshot.levels)
    )
    if not write.rows:
        storage.remove_if_owned(spark, folder)
        return write, 0
    if settings.max_file_bytes:
        write_snapshot = replace(
            snapshot, commit=replace(snapshot.commit, bases=[write], changes=[])
        )
        fit_files(
            write_snapshot,
            settings.max_file_bytes,
            partial(_rewrite_partitions, kind, folder),
        )
    if settings.indexed_columns:
        stats = scan_stats(snapshot, [write], settings.indexed_columns)
        write = save_stats(snapshot, write, stats)
    return write, metrics.get["input_rows"]


def repartition_for_write(snapshot: Snapshot, rows: DataFrame) -> DataFrame:
    """Repartition ``rows`` so that they can be precombined in the tasks that write them.

    A scan of the key columns counts the rows per folder and detects hot keys that would skew a
    task. If there are any, a second scan precombines their rows first. If the remaining input is
    mostly duplicates, ``rows`` is returned unchanged, as precombining before the shuffle is cheaper.
    """
    if not snapshot.levels:
        return rows
    layout = snapshot.layout
    rows_per_task = snapshot.task_rows
    key_hash = F.hash(*layout.key)
    key_counts = (
        _with_folder_hash(snapshot, rows)
        .groupBy("_folder", key_hash.alias("key"))
        .count()
    )
    hot_key = when(
        col("count") > max(rows_per_task * partitioned.SMALL_PARTITION_RATIO, 1),
        col("key"),
    )
    groups = (
        key_counts.groupBy(col("_folder").alias("folder"), hot_key.alias("hot_key"))
        .agg(count("*").alias("keys"), F.sum("count").alias("rows"))
        .collect()
    )
    folder_stats = [group for group in groups if group.hot_key is None]
    folder_sizes = {group.folder: group.rows for group in folder_stats}
    if sum(folder_sizes.values()) > _MAX_ROWS_PER_KEY * sum(
        group.keys for group in folder_stats
    ):
        return rows
    if hot_keys := [group.hot_key for group in groups if group.hot_key is not None]:
        is_hot = key_hash.isin(hot_keys)
        precombined_df = layout.precombine(rows.filter(is_hot), layout.order_by)
        rows = precombined_df.union(
            with_input_defaults(rows.filter(~is_hot)).select(*precombined_df.columns)
        )
    hashed_df = _with_folder_hash(snapshot, rows)
    return partitioned.repartition_by_size(
        hashed_df, "_folder", folder_sizes, layout.key, rows_per_task
    )


def _with_folder_hash(snapshot: Snapshot, rows: DataFrame) -> DataFrame:
    """Add a ``_folder`` hash column. Collisions are harmless: those folders just share tasks."""
    return _with_bucket(snapshot, rows).withColumn("_folder", F.hash(*snapshot.levels))


def _with_bucket(snapshot: Snapshot, rows: DataFrame) -> DataFrame:
    if num_buckets := snapshot.commit.settings.buckets:
        return rows.withColumn(
            BUCKET_COLUMN,
            compute_bucket(col(snapshot.layout.record_key[0]), num_buckets),
        )
    return rows


def _write_partitions(
    snapshot: Snapshot, kind: str, rows: DataFrame, folder: str
) -> None:
    layout = snapshot.layout
    output_df = _with_bucket(snapshot, rows.to(layout.stored_schema))
    options = layout.base_file_options if kind == "base" else None
    with default_setting(
        snapshot.spark, ADVISORY_PARTITION_SIZE_CONF, str(snapshot.task_bytes)
    ):
        partitioned.write_partitions(
            output_df, folder, snapshot.levels, layout.record_key, options
        )


def _rewrite_partitions(
    kind: str, folder: str, snapshot: Snapshot, rows: DataFrame
) -> Snapshot:
    """Overwrite whole partitions of an uncommitted write."""
    spark = snapshot.spark
    staging_folder = storage.allocate_folder_path(snapshot.data_folder, "_draft")
    try:
        _write_partitions(snapshot, kind, rows, staging_folder)
        for partition in partitioned.list_partitions(
            spark, staging_folder, snapshot.levels
        ):
            storage.remove_if_owned(spark, folder, partition)
            storage.move_own(spark, staging_folder, partition, f"{folder}/{partition}")
    finally:
        storage.remove_if_owned(spark, staging_folder)
    return snapshot


def _build_write_metrics(partition_columns: Sequence[str]) -> list[Column]:
    values_expr = ", ".join(f"string(`{name}`)" for name in partition_columns) or "''"
    counts_expr = f"approx_top_k(to_json(array({values_expr})), {_MAX_PARTITIONS}, {_MAX_PARTITIONS})"
    return [
        count("*").alias("rows"),
        F.sum("input_rows").alias("input_rows"),
        expr(counts_expr).alias("partitions"),
    ]


def _count_rows_by_folder(
    metrics: dict, partition_columns: Sequence[str]
) -> dict[str, int]:
    counts_by_folder = {
        partitioned.partition_folder(
            dict(zip(partition_columns, json.loads(values_json)))
        ): row_count
        for values_json, row_count in sorted(metrics["partitions"])
    }
    if sum(counts_by_folder.values()) != metrics["rows"]:
        raise ValueError(
            f"one write cannot have more than {_MAX_PARTITIONS} partitions"
        )
    return counts_by_folder
