"""Last-write-wins deduplication: keep the latest rows per key according to the ordering columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc


def newest_first(key_cols: Sequence[str], order_cols: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by key and sorted by ``order_cols`` descending, nulls last."""
    return Window.partitionBy(*key_cols).orderBy(*map(desc, order_cols))


def newest(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows per key in descending order, numbered from 1 in ``rank_col``.

    Spark also applies a limit on ``row_number`` before the shuffle, so a hot key shuffles at most
    ``limit`` rows per task. Key filters and column pruning are still pushed down to the scan.
    """
    row_number = F.row_number().over(newest_first(key_cols, order_cols))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def latest(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key with all its columns. Nulls in ``order_cols`` sort last."""
    return newest(df, key_cols, order_cols, 1, "_rank").drop("_rank")
