"""DataFrame helpers shared by the corpus operators."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

from rosterlake import storage
from rosterlake.operators.components import connected_components
from rosterlake.session import default_setting, get_shuffle_partitions

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Non-null composite join key that matches only for rows with the same doc_id and text.
ROW_KEY = ["_doc_no", "_doc_hash"]

_TASKS_PER_CORE = 32
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        col("doc_id").cast("long"), coalesce(col("text"), lit("")).alias("text")
    )


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add :data:`ROW_KEY` so results can be joined back even when ids are null or duplicated."""
    doc_id = col("doc_id").cast("long")
    key_exprs = coalesce(doc_id, lit(0)), xxhash64(
        doc_id, coalesce(col("text"), lit(""))
    )
    return docs.withColumns(dict(zip(ROW_KEY, key_exprs)))


def alias_passthrough_columns(rows: DataFrame, *used_cols: str) -> DataFrame:
    """Give all but ``used_cols`` positional aliases to avoid collisions with intermediate columns."""
    return rows.toDF(
        *(name if name in used_cols else f"_{i}" for i, name in enumerate(rows.columns))
    )


def restore_columns(rows: DataFrame, original_df: DataFrame) -> DataFrame:
    """Undo :func:`alias_passthrough_columns`, keeping only the columns of ``original_df``."""
    indexed_names = enumerate(original_df.columns)
    aliases = [
        f"_{i}" if f"_{i}" in rows.columns else name for i, name in indexed_names
    ]
    return rows.select(*aliases).toDF(*original_df.columns)


def stage(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` as a table in the shared scratch directory, which survives executor loss.

    The step's shuffle files are cleaned up immediately so they do not accumulate across steps.
    """
    return _write_and_reload(
        rows, storage.allocate_scratch_folder(rows.sparkSession, purpose)
    )


@contextmanager
def staged(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Materialize ``rows`` like :func:`stage`, and delete the table when the context exits."""
    path = storage.allocate_scratch_folder(rows.sparkSession, purpose)
    try:
        yield _write_and_reload(rows, path)
    finally:
        storage.remove_if_owned(rows.sparkSession, path)


def join_aggregate(
    rows: DataFrame, agg_df: DataFrame, join_key: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to an aggregate on a potentially skewed ``join_key``.

    The aggregate is materialized first. Spark then broadcasts it if it is small on disk, and otherwise
    applies skew join optimization, which it cannot do while the aggregate shares the join's shuffle.
    """
    return rows.join(stage(agg_df, "totals"), join_key, how)


def compute_num_partitions(
    rows: DataFrame, total_size: int | None, partition_size: int
) -> int:
    """Return the partition count needed to stay within ``partition_size``, with at least one per core."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(math.ceil((total_size or 0) / partition_size), cores)


def group_by_partition(
    rows: DataFrame, partition_col: str, num_partitions: int, *keys: str
) -> GroupedData:
    """Group by an ``int`` partition id in ``[0, num_partitions)``, spreading groups evenly across tasks.

    The logical partition count scales with the input, while the task count is capped by cluster size.
    A task holds one logical partition at a time, or one of its subgroups if extra ``keys`` are given.
    """
    spark = rows.sparkSession
    max_tasks = max(
        get_shuffle_partitions(spark),
        _TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
    )
    return rows.repartitionById(min(num_partitions, max_tasks), partition_col).groupBy(
        partition_col, *keys
    )


def hash_partition_id(num_partitions: int, *columns: Column | str) -> Column:
    """Hash ``columns`` to an ``int`` in ``[0, num_partitions)`` that is deterministic across retries."""
    return pmod(xxhash64(*columns), lit(num_partitions)).cast("int")


def with_component_root(rows: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add ``root``, identifying the connected component of ``node_col`` given ``(hub, node)`` edges."""
    roots = connected_components(edges).toDF(node_col, "root")
    return rows.join(roots, node_col, "left").withColumn(
        "root", coalesce("root", node_col)
    )


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    with default_setting(rows.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
