"""Bin packing within groups of any size.

A large group is hash-partitioned into shards that are packed independently. Each shard ends up with
at most one bin that is half full or less, so a second merge step only needs the two smallest bins
of each shard. After that, no two bins of a group can be merged without exceeding the capacity.
"""

import heapq
from bisect import bisect_left, insort
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, coalesce, col, count, pmod, xxhash64
from pyspark.sql.types import StructType

from rosterlake import storage
from rosterlake.operators.latest import newest
from rosterlake.schemas import LONG, schema_of
from rosterlake.session import register_module_by_value

register_module_by_value(__name__)

ITEMS_PER_SHARD = 50_000


def pack(
    items: DataFrame, capacity: int, items_per_shard: int = ITEMS_PER_SHARD
) -> DataFrame:
    """Assign ``(group, item, size)`` rows to per-group bins of at most ``capacity``.

    ``item`` is a unique integer. Adds ``bin``, the minimum ``item`` in the bin, and ``bin_size``.
    """
    shard_count = ceil(count("*") / items_per_shard).alias("shards")
    shards = storage.materialize(items.groupBy("group").agg(shard_count), "shards")
    sharded = items.join(shards, "group").withColumn(
        "shard", pmod(xxhash64("item"), "shards")
    )
    packed = storage.materialize(
        _pack_groups(sharded, ["group", "shard"], _best_fit, capacity), "bins"
    )

    bins = packed.where((col("shards") > 1) & (col("item") == col("bin")))
    bins = bins.withColumn("room", capacity - col("bin_size"))
    smallest_bins = newest(bins, ["group", "shard"], ["room", "item"], 2, "rank")
    candidates = smallest_bins.select("group", "item", col("bin_size").alias("size"))
    merged = _pack_groups(candidates, ["group"], _merge_smallest_bins, capacity).select(
        "item", "bin", "bin_size"
    )
    return packed.join(
        merged.toDF("bin", "joined_bin", "joined_size"), "bin", "left"
    ).select(
        *items.columns,
        coalesce("joined_bin", "bin").alias("bin"),
        coalesce("joined_size", "bin_size").alias("bin_size"),
    )


def _pack_groups(
    items: DataFrame,
    group_cols: list[str],
    assign_bins: Callable[[list[int], int], list[int]],
    capacity: int,
) -> DataFrame:
    def pack_group(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["size", "item"], ascending=False, ignore_index=True)
        bins = pdf.groupby(pd.Series(assign_bins(pdf["size"].tolist(), capacity)))
        min_item = bins["item"].transform("min")
        total_size = bins["size"].transform("sum")
        return pdf.assign(bin=min_item, bin_size=total_size)

    schema = StructType([*items.schema, *schema_of(bin=LONG, bin_size=LONG)])
    return items.groupBy(*group_cols).applyInPandas(pack_group, schema)


def _best_fit(sizes: list[int], capacity: int) -> list[int]:
    """Return a bin number for each size, using the fullest bin that fits it or else a new bin."""
    open_bins, assignments = [], []
    for index, size in enumerate(sizes):
        best_index = bisect_left(open_bins, (size,))
        remaining, bin_no = (
            open_bins.pop(best_index)
            if best_index < len(open_bins)
            else (capacity, index)
        )
        insort(open_bins, (remaining - size, bin_no))
        assignments.append(bin_no)
    return assignments


def _merge_smallest_bins(sizes: list[int], capacity: int) -> list[int]:
    """Return a bin number for each size, merging the two smallest bins while they fit in one."""
    bins = sorted((size, [index]) for index, size in enumerate(sizes))
    while len(bins) > 1 and bins[0][0] + min(bins[1:3])[0] <= capacity:
        first = heapq.heappop(bins)
        second = heapq.heappop(bins)
        heapq.heappush(bins, (first[0] + second[0], first[1] + second[1]))
    bin_by_index = {index: members[0] for _, members in bins for index in members}
    return [bin_by_index[index] for index in range(len(sizes))]
