"""Approximately balanced range partitioning, as a column that is stable across scans and retries.

``repartitionByRange`` resamples its bounds on every run and does not expose them. Here they are
sampled once and embedded as a literal, so all branches of a plan assign a row to the same range.
Bounds come from a fixed-size sample; they only affect row placement and never filter rows out.
"""

from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    col,
    collect_list,
    explode,
    floor,
    from_json,
    get,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

MAX_RANGES = 4_096

_SAMPLES_PER_RANGE = 64
_JSON_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


class HotGroups(NamedTuple):
    """A flag for rows in hot groups and, for those rows, a range ID (``piece``) in sort order."""

    is_hot: Column
    piece: Column


def sample_for_bounds(df: DataFrame, range_count: int) -> DataFrame:
    """Sample enough rows to estimate the bounds of ``range_count`` ranges."""
    if not 1 <= range_count <= MAX_RANGES:
        raise ValueError(
            f"the number of ranges must be from 1 to {MAX_RANGES}, not {range_count}"
        )
    fraction = min(1.0, _SAMPLES_PER_RANGE * range_count / max(df.count(), 1))
    return df.sample(fraction, seed=0)


def range_partition_id(
    df: DataFrame, columns: Sequence[str], range_count: int
) -> Column:
    """Return an ID in ``[0, range_count)`` that splits ``df`` evenly in ``columns`` order."""
    return _binary_search_bounds(
        df, columns, _sample_bounds(df, columns, range_count, columns)
    )


def find_hot_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    range_count: int,
) -> HotGroups:
    """Find groups with more than about ``1 / range_count`` of the rows.

    These hot groups are split into ``range_count`` ranges in total.
    """
    columns = [*group_cols, *order_cols]
    bound_counts = Counter(
        bound.group for bound in _sample_bounds(df, group_cols, range_count, group_cols)
    )
    hot_hashes = {group_hash for group_hash, count in bound_counts.items() if count > 1}
    if not hot_hashes:
        return HotGroups(lit(False), lit(None).cast("int"))
    is_hot = xxhash64(*group_cols).isin(sorted(hot_hashes))
    return HotGroups(
        is_hot,
        when(is_hot, range_partition_id(df.filter(is_hot), columns, range_count)),
    )


def _sample_bounds(
    df: DataFrame, columns: Sequence[str], range_count: int, group_cols: Sequence[str]
) -> list[Row]:
    """Return up to ``range_count - 1`` bounds, each as JSON with the hash of its ``group_cols``."""
    sample_df = sample_for_bounds(df.select(*columns), range_count)
    range_ids = sequence(lit(0), lit(range_count - 1))
    starts = transform(
        range_ids, lambda n: get("drawn", floor(n * size("drawn") / range_count))
    )
    return (
        sample_df.agg(sort_array(collect_list(struct(*columns))).alias("drawn"))
        .select(explode(array_compact(F.slice(starts, 2, range_count))).alias("bound"))
        .select(
            to_json("bound", _JSON_TIMESTAMP_OPTIONS).alias("json"),
            xxhash64(*(col("bound")[name] for name in group_cols)).alias("group"),
        )
        .collect()
    )


def _binary_search_bounds(
    df: DataFrame, columns: Sequence[str], bounds: Sequence[Row]
) -> Column:
    """Count the bounds less than or equal to each row's value, using binary search."""
    bounds_json = "[" + ",".join(bound.json for bound in bounds) + "]"
    bounds_type = ArrayType(df.select(*columns).schema)
    sorted_bounds = sort_array(
        from_json(lit(bounds_json), bounds_type, _JSON_TIMESTAMP_OPTIONS)
    )
    value, start_index = struct(*columns), 0
    if len(columns) == 1:
        # Scalars compare much faster than structs but are not null-safe, so skip the null bounds.
        value, sorted_bounds = col(columns[0]), sorted_bounds[columns[0]]
        start_index = sum(bound.json == "{}" for bound in bounds)
    steps = [2**power for power in reversed(range(max(len(bounds), 1).bit_length()))]

    def advance(index: Column, step: Column) -> Column:
        can_advance = get(sorted_bounds, index + step - 1) <= value
        return when(can_advance, index + step).otherwise(index)

    return aggregate(lit(steps), lit(start_index), advance)
