"""Bloom filters stored as tables, built by an aggregation and probed by a join.

These are split-block Bloom filters: a key sets eight bits in one 256-bit block, and each block is
a row. A filter of any size can be built in parallel, and no task has to hold all of it in memory.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64

# Averaging at most ten keys per block keeps the false positive rate to about 1 in 10,000.
KEYS_PER_BLOCK = 10
HASH_COLUMNS = ("_slot", "_bits")

_BIT_MASK_TEMPLATE = "shiftleft(1L, int(shiftright(_bits, {}) & 63))"
# Set two bits per word of a block, each selected by six bits of the key's hash.
_WORD_MASKS = {
    f"word_{n}": f"({_BIT_MASK_TEMPLATE.format(12 * n)} | {_BIT_MASK_TEMPLATE.format(12 * n + 6)})"
    for n in range(4)
}


def with_hashes(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Add the two hashes of ``key_cols`` that the other functions in this module require."""
    hashes = xxhash64(*key_cols), xxhash64(lit("bits"), *key_cols)
    return df.withColumns(dict(zip(HASH_COLUMNS, hashes)))


def block_index(block_count: Column) -> Column:
    """Return the row's block index in a filter of ``block_count`` blocks."""
    return pmod("_slot", block_count)


def block_word_aggregates() -> list[Column]:
    """Return the bitwise OR aggregates that build a block's words from its rows."""
    return [expr(f"bit_or({mask}) AS {word}") for word, mask in _WORD_MASKS.items()]


def may_contain() -> Column:
    """Return whether all of the row's bits are set in the joined block."""
    return expr(
        " AND ".join(f"(~{word} & {mask}) = 0" for word, mask in _WORD_MASKS.items())
    )
