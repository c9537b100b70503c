"""A per-partition Bloom filter index for finding the partitions that may contain a record key.

Filter sizes are powers of two, and ``level`` is the exponent. Each key is therefore probed once
per distinct filter size rather than once per partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    ceil,
    collect_set,
    explode,
    expr,
    greatest,
    lit,
    log2,
    sequence,
)

from rosterlake import storage
from rosterlake.operators import bloom
from rosterlake.session import get_shuffle_partitions
from rosterlake.sources.outputs import replace_table

_JOIN_KEYS_PER_TASK = 8


def write_filters(
    df: DataFrame, partition_by: Sequence[str], key: str, folder: str
) -> DataFrame:
    """Write a Bloom filter of each partition's ``key`` values and return the saved index."""
    blocks_needed = greatest(approx_count_distinct(key) / bloom.KEYS_PER_BLOCK, lit(1))
    level = ceil(log2(blocks_needed)).cast("int").alias("level")
    levels = storage.materialize(df.groupBy(*partition_by).agg(level), "filter-sizes")
    blocks = (
        bloom.with_hashes(df.select(*partition_by, key), [key])
        .join(levels, list(partition_by))
        .groupBy(*partition_by, "level", _block_no())
        .agg(*bloom.block_word_aggregates())
    )
    return replace_table(blocks, folder)


def probe_filters(
    filters: DataFrame, partition_by: Sequence[str], lookup_keys: DataFrame, key: str
) -> DataFrame:
    """Pair each distinct lookup key with every partition whose filter may contain it."""
    # A filter with few blocks would skew the join onto a few tasks. Replicating its blocks produces
    # a larger, equivalent filter.
    min_level = (
        _JOIN_KEYS_PER_TASK * get_shuffle_partitions(filters.sparkSession) - 1
    ).bit_length()
    replicas = sequence(
        "block_no", greatest("block_no", lit(2**min_level - 1)), _block_count()
    )
    level = greatest("level", lit(min_level))
    blocks = filters.withColumn("block_no", explode(replicas)).withColumn(
        "level", level
    )

    levels = filters.agg(collect_set(level)).scalar()  # at most 63 values
    probes = (
        bloom.with_hashes(lookup_keys.select(key).dropna().distinct(), [key])
        .withColumn("levels", levels)
        .withColumn("level", explode("levels"))
        .select(key, *bloom.HASH_COLUMNS, "level", _block_no())
    )
    hits = probes.join(blocks, ["level", "block_no"]).filter(bloom.may_contain())
    return hits.select(key, *partition_by)


def _block_count() -> Column:
    return expr("shiftleft(1L, level)")


def _block_no() -> Column:
    return bloom.block_index(_block_count()).alias("block_no")
