"""Window functions for groups that are too large for one task.

A standard window shuffles an entire group to one task. This module splits each group into blocks
and aggregates each block to one summary row. A window over the summaries carries values across
blocks, so the row-level window only ever spans a single block::

    window = BlockedWindow.by_position(["log_partition"], "log_offset")
    window.apply(messages, previous_time=window.lag(F.col("log_time")))

The input is read twice and must be deterministic. Group columns must not be null.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    greatest,
    lit,
    max_by,
    min_by,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from rosterlake.operators.ranges import MAX_RANGES, find_hot_groups
from rosterlake.session import get_shuffle_partitions

POSITION_BLOCK_BITS = 16

_BLOCK = "_block"
_BLOCKS_PER_TASK = 4


def get_block_count(df: DataFrame) -> int:
    """Return a block count for ``df`` that gives each shuffle task a few blocks."""
    return min(_BLOCKS_PER_TASK * get_shuffle_partitions(df.sparkSession), MAX_RANGES)


class BlockedWindowFunction(NamedTuple):
    """A window function decomposed into three stages."""

    summary: Column  # Partial aggregate over the rows of a block
    carry: Callable[
        [Column], Column
    ]  # Computes a block's carry value from the block summaries
    finish: Callable[[Column], Column]  # Computes a row's result from the carry value
    needs_carry: bool = (
        False  # Whether the carry value is required even for unsplit groups
    )


class BlockedWindow:
    """A window partitioned by ``group`` and sorted by ``order``, evaluated per block.

    ``block`` is an integer that is non-decreasing in ``order`` within a group. It may be null for
    an entire group, which leaves that group unsplit. The class methods derive it for common cases.
    Without a ``block`` this is a standard window, for groups that are known to be small.
    """

    def __init__(
        self, group: Sequence[str], order: Sequence[str], block: Column | None = None
    ):
        self._keys = [*group, _BLOCK]
        self._order = list(order)
        self._block = block
        self._rows = Window.partitionBy(
            *(group if block is None else self._keys)
        ).orderBy(*order)
        self._blocks = Window.partitionBy(*group)

    @classmethod
    def by_position(cls, group: Sequence[str], position_col: str) -> "BlockedWindow":
        """Create blocks from fixed-width ranges of an integer column that is unique per group."""
        return cls(group, [position_col], shiftright(position_col, POSITION_BLOCK_BITS))

    @classmethod
    def by_range(
        cls, df: DataFrame, group: Sequence[str], order: Sequence[str]
    ) -> "BlockedWindow":
        """Create range blocks for any ordering. Scans ``df`` eagerly and splits only hot groups."""
        return cls(
            group, order, find_hot_groups(df, group, order, get_block_count(df)).piece
        )

    @classmethod
    def by_hash(
        cls, df: DataFrame, group: Sequence[str], *salt_cols: str
    ) -> "BlockedWindow":
        """Create unordered blocks by hashing ``salt_cols``. Only valid with :meth:`total`."""
        return cls(group, [], pmod(xxhash64(*salt_cols), lit(get_block_count(df))))

    def apply(
        self,
        df: DataFrame,
        summarized: DataFrame | None = None,
        **funcs: BlockedWindowFunction,
    ) -> DataFrame:
        """Add one column to ``df`` for each named window function.

        ``summarized`` may supply the same rows with expensive extra columns that only totals need.
        """
        block = self._block
        if any(func.needs_carry for func in funcs.values()):
            block = coalesce(lit(block), lit(0))
        if block is None:
            return df.withColumns(
                {name: funcs[name].finish(lit(None)) for name in funcs}
            )
        carry_funcs = {f"_carried_{name}": func for name, func in funcs.items()}
        carry_df = (
            (df if summarized is None else summarized)
            .withColumn(_BLOCK, block)
            .filter(col(_BLOCK).isNotNull())
            .groupBy(*self._keys)
            .agg(*(func.summary.alias(name) for name, func in carry_funcs.items()))
            .withColumns(
                {name: func.carry(col(name)) for name, func in carry_funcs.items()}
            )
        )
        result_cols = {
            name: funcs[name].finish(col(f"_carried_{name}")) for name in funcs
        }
        joined_df = df.withColumn(_BLOCK, block).join(carry_df, self._keys, "left")
        return joined_df.withColumns(result_cols).select(*df.columns, *funcs)

    def lag(self, value: Column) -> BlockedWindowFunction:
        """Return ``value`` from the previous row, or null for a group's first row."""
        return self._neighbour(value, F.lag, max_by, asc(_BLOCK))

    def lead(self, value: Column) -> BlockedWindowFunction:
        """Return ``value`` from the next row, or null for a group's last row."""
        return self._neighbour(value, F.lead, min_by, desc(_BLOCK))

    def max_before(self, value: Column) -> BlockedWindowFunction:
        """Return the maximum ``value`` over the group's preceding rows."""
        in_block = F.max(value).over(
            self._rows.rowsBetween(Window.unboundedPreceding, -1)
        )
        return BlockedWindowFunction(
            F.max(value),
            lambda summary: F.max(summary).over(self._earlier_blocks()),
            lambda carry: greatest(carry, in_block),
        )

    def running_sum(self, value: Column) -> BlockedWindowFunction:
        """Return the cumulative sum of a non-null ``value``, including the current row."""
        in_block = F.sum(value).over(
            self._rows.rowsBetween(Window.unboundedPreceding, 0)
        )
        return BlockedWindowFunction(
            F.sum(value),
            lambda summary: F.sum(summary).over(self._earlier_blocks()),
            lambda carry: coalesce(carry, lit(0)) + in_block,
        )

    def total(
        self, summary: Column, merge: Callable[[Column], Column]
    ) -> BlockedWindowFunction:
        """Aggregate a whole group: compute ``summary`` per block, then combine with ``merge``."""
        return BlockedWindowFunction(
            summary,
            lambda block_summary: merge(block_summary).over(self._blocks),
            lambda group_total: group_total,
            needs_carry=True,
        )

    def _earlier_blocks(self):
        return self._blocks.orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)

    def _neighbour(
        self,
        value: Column,
        offset_func: Callable,
        boundary_agg: Callable,
        block_order: Column,
    ) -> BlockedWindowFunction:
        # Wrap in a struct to distinguish an adjacent row with a null value from no adjacent row.
        wrapped = struct(value.alias("value"))
        in_block = offset_func(wrapped).over(self._rows)
        return BlockedWindowFunction(
            boundary_agg(wrapped, struct(*self._order)),
            lambda summary: F.lag(summary).over(self._blocks.orderBy(block_order)),
            lambda carry: coalesce(in_block, carry)["value"],
        )
