"""Extend repeats found within short segments into maximal repeats across the corpus.

A long passage is first detected as a chain of overlapping groups. Groups with the same offset
pattern are merged without reading any text. A merged group ends either where its occurrences differ
or where other documents begin to share it. To distinguish these cases, the bytes around each
occurrence are compared over increasing ranges until every group has a mismatch on both sides.

The common prefix of a set of strings equals that of its minimum and maximum. Each group is therefore
compared using min and max aggregates, without collecting its occurrences in a single task.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_set,
    count_if,
    greatest,
    inline,
    least,
    length,
    lit,
    reverse,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from rosterlake.llm.frames import ROW_KEY, join_aggregate, stage

_INITIAL_EXTENSION_BYTES = 64
_EXTENSION_GROWTH_FACTOR = 16


def extend_groups(occurrences: DataFrame, texts: DataFrame) -> DataFrame:
    """Extend each group while all its occurrences match, then deduplicate the results.

    ``occurrences`` is a materialized table of ``group_id``, ``length``, the row key and ``start``
    that lists every occurrence of each group; the result has the same columns. ``texts`` holds the
    bytes for each row key in ``data``.
    """
    chains = stage(
        _merge_overlapping_groups(_with_offset_patterns(occurrences)), "repeat-chains"
    )
    positions = occurrences.drop("length")
    active = chains.withColumn("shift", lit(0).cast("long"))
    finished = []
    extension_bytes = _INITIAL_EXTENSION_BYTES
    while not finished or not active.isEmpty():
        extended = stage(
            _extend_groups_once(active, positions, texts, extension_bytes),
            "grown-repeats",
        )
        finished.append(extended.filter("NOT goes_on"))
        active = extended.filter("goes_on").drop("goes_on")
        extension_bytes = extension_bytes * _EXTENSION_GROWTH_FACTOR
    distinct_groups = (
        reduce(DataFrame.unionByName, finished)
        .groupBy("pattern", col("origin") - col("shift"), "length")
        .agg(F.min(struct("group_id", "shift")).alias("first"))
        .select("first.*", "length")
    )
    start = (col("start") - col("shift")).alias("start")
    return join_aggregate(positions, distinct_groups, "group_id").select(
        "group_id", "length", *ROW_KEY, start
    )


def _with_offset_patterns(occurrences: DataFrame) -> DataFrame:
    """Return each group's minimum start (``origin``) and hash of relative positions (``pattern``)."""
    origins = occurrences.groupBy("group_id").agg(F.min("start").alias("origin"))
    position_hash = xxhash64(*ROW_KEY, col("start") - col("origin")).cast(
        "decimal(28, 0)"
    )
    return (
        join_aggregate(occurrences, origins, "group_id")
        .groupBy("group_id", "origin", "length")
        .agg(F.sum(position_hash).alias("pattern"))
    )


def _merge_overlapping_groups(groups: DataFrame) -> DataFrame:
    """Merge overlapping groups with the same pattern into the first, with the combined ``length``."""
    # All groups of a pattern occur in one document, so its length bounds the window partition size.
    pattern_window = Window.partitionBy("pattern").orderBy("origin", "group_id")
    end = col("origin") + col("length")
    prev_max_end = F.max(end).over(
        pattern_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        groups.withColumn("after_gap", col("origin") > prev_max_end)
        .withColumn("run", count_if("after_gap").over(pattern_window))
        .groupBy("pattern", "run")
        .agg(
            F.min(struct("origin", "group_id")).alias("first"), F.max(end).alias("end")
        )
        .select(
            "pattern", "first.*", (col("end") - col("first.origin")).alias("length")
        )
    )


def _extend_groups_once(
    groups: DataFrame, positions: DataFrame, texts: DataFrame, extension_bytes: int
) -> DataFrame:
    """Extend groups by up to ``extension_bytes`` per side; ``goes_on`` flags those at the limit.

    A group begins ``shift`` bytes before its start offsets in ``positions``.
    """
    start = (col("start") - col("shift")).alias("start")
    requests = positions.join(groups, "group_id").groupBy(*ROW_KEY)
    requests = requests.agg(
        collect_set(struct("group_id", start, "length")).alias("requests")
    )
    joined = join_aggregate(texts, requests, ROW_KEY).select("data", inline("requests"))

    left_length = least("start", lit(extension_bytes))
    left_context = _reverse_nibbles(
        substring("data", col("start") - left_length + 1, left_length)
    )
    right_context = substring("data", col("start") + col("length") + 1, extension_bytes)
    context_bounds = (
        joined.select(
            "group_id", left_context.alias("before"), right_context.alias("after")
        )
        .groupBy("group_id")
        .agg(
            *(
                array(F.min(side), F.max(side)).alias(side)
                for side in ("before", "after")
            )
        )
    )
    match_lengths = context_bounds.select(
        "group_id",
        *(
            _common_prefix_length(col(side), extension_bytes).alias(side)
            for side in ("before", "after")
        )
    )
    updated_columns = {
        "shift": col("shift") + col("before"),
        "length": col("before") + col("length") + col("after"),
        "goes_on": greatest("before", "after") == extension_bytes,
    }
    return (
        groups.join(match_lengths, "group_id")
        .withColumns(updated_columns)
        .drop("before", "after")
    )


def _reverse_nibbles(data: Column) -> Column:
    """Reverse the byte order. Each byte's nibbles are also swapped, which preserves equality."""
    return unhex(reverse(F.hex(data)))


def _common_prefix_length(pair: Column, max_length: int) -> Column:
    """Binary search for the common prefix length of two values of at most ``max_length`` bytes."""

    def extend_prefix(prefix_length: Column, step: Column) -> Column:
        min_prefix, max_prefix = (
            substring(pair[index], 1, prefix_length + step) for index in (0, 1)
        )
        is_match = (length(min_prefix) == prefix_length + step) & (
            min_prefix == max_prefix
        )
        return when(is_match, prefix_length + step).otherwise(prefix_length)

    steps = [2**power for power in reversed(range(max_length.bit_length()))]
    return aggregate(lit(steps), lit(0), extend_prefix)
