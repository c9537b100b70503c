"""Prefilter a large table by key to avoid shuffling rows that cannot match.

The lookup keys are broadcast as a filter whose size is bounded regardless of the key values:
hashes for a small key set, or a Bloom filter for a large one. Beyond that, filtering is skipped.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from rosterlake.operators import bloom

# At 8 bytes per hash, this is at most 16 MB.
MAX_BROADCAST_HASHES = 2_000_000
# At 40 bytes per block, this is at most 80 MiB.
MAX_BROADCAST_BLOCKS = 2**21
# With this many keys, the largest filter has a false positive rate of about 1 in 7.
MAX_BROADCAST_KEYS = 100_000_000


def split_by_keys(
    df: DataFrame, keys_df: DataFrame, key: Sequence[str], key_count: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches for ``keys_df`` and non-matches, without shuffling it.

    ``key_count`` must be at least the number of rows in ``keys_df``. If there are too many keys to
    broadcast in any form, every row is treated as a possible match.
    """
    if key_count > MAX_BROADCAST_KEYS:
        return df, df.limit(0)
    filter_df, condition = _build_key_filter(keys_df, key, key_count)
    hashed_df = bloom.with_hashes(df, key)
    return (
        hashed_df.join(broadcast(filter_df), condition, "left_semi").drop(
            *bloom.HASH_COLUMNS
        ),
        hashed_df.join(broadcast(filter_df), condition, "left_anti").drop(
            *bloom.HASH_COLUMNS
        ),
    )


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return all rows for matching keys and any false positive keys. An exact join must follow."""
    return split_by_keys(df, keys_df, key, keys_df.count())[0]


def _build_key_filter(
    keys_df: DataFrame, key: Sequence[str], count: int
) -> tuple[DataFrame, Column]:
    """Return the filter DataFrame to broadcast and the join condition that probes it."""
    if count <= MAX_BROADCAST_HASHES:
        key_hash = xxhash64(*key)
        return keys_df.select(key_hash.alias("_wanted")), key_hash == col("_wanted")
    block_no = bloom.block_index(
        lit(min(count // bloom.KEYS_PER_BLOCK, MAX_BROADCAST_BLOCKS))
    )
    by_block = bloom.with_hashes(keys_df, key).groupBy(block_no.alias("_block_no"))
    condition = (block_no == col("_block_no")) & bloom.may_contain()
    return by_block.agg(*bloom.block_word_aggregates()), condition
