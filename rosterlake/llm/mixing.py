"""Resample corpus sources to target weights using only built-in DataFrame functions.

Each source gets a word budget, filled with as many full epochs as fit. The final partial epoch
orders documents by a hashed key and stops where their cumulative word count reaches the budget.

The keys are uniformly distributed, so equal-width key ranges hold similar numbers of documents.
Each source is range-partitioned according to its size. Every range is sorted and summed
independently, and a prefix sum over the range totals gives their offsets, so no task has to process
an entire source.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from rosterlake.llm.frames import (
    ROW_KEY,
    WORD_PATTERN,
    stage,
    alias_passthrough_columns,
    restore_columns,
    with_row_key,
)

# Rows that match on these columns are duplicates and are sampled consecutively.
_DUPLICATE_KEY = [*ROW_KEY, "_source"]


@dataclass(frozen=True)
class Mixture:
    """Source weights and sampling settings for a data mixture.

    ``weights`` is either a mapping from source to weight, with unlisted sources defaulting to 0, or
    a sequence assigned round-robin to the sources in code point order, nulls last. The total budget
    is ``share`` times the corpus word count. Each source is capped at ``max_epochs`` epochs, and any
    shortfall is redistributed to the others by weight. ``seed`` determines the document order.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0
    docs_per_range: int = 1000

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.share < 0 or self.max_epochs < 1:
            raise ValueError(
                "a mixture needs weights and a share of 0 or more, and an epoch"
            )


def plan_mix(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute how many words to sample from each row of ``doc_id``, ``text`` and ``source``.

    Returns ``doc_id``, ``size`` (word count), the source's ``source_size`` and ``target``, ``taken``
    (words sampled, including repeats) and ``source``. For each source, ``taken`` sums to the rounded
    target. Null is treated as its own source, and null text has zero words. Rows with null or
    duplicate ids are handled normally. Other columns are ignored, and empty input produces empty
    output.
    """
    plan = _build_sampling_plan(docs, mixture).withColumn(
        "copy", explode(sequence(lit(1), "copies"))
    )
    sampled_words = _sampled_word_count(
        col("size"), col("epochs"), col("left"), col("copy")
    )
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
    )


def mix_sources(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Sample ``docs`` according to :func:`plan_mix`, preserving all columns.

    A row is emitted once for each epoch that samples it. At most one output row per source has its
    ``text`` truncated to fit the budget. Rows without words are dropped.
    """
    plan = _build_sampling_plan(docs, mixture).filter(
        (col("size") > 0) & (greatest("epochs", "left") > 0)
    )
    size, epochs, remaining_budget, num_copies = map(
        col, ("size", "epochs", "left", "copies")
    )
    plan = stage(
        plan.select(*_DUPLICATE_KEY, size, epochs, remaining_budget, num_copies),
        "mix-plan",
    )
    joined = _with_duplicate_key(docs).join(plan, _DUPLICATE_KEY)

    # Duplicates only need row numbers when the budget runs out partway through their group.
    spans_cutoff = (
        (num_copies > 1)
        & (remaining_budget > 0)
        & (remaining_budget < num_copies * size)
    )
    numbered = joined.filter(~spans_cutoff).withColumn("_copy", lit(1).cast("long"))
    if not plan.filter(spans_cutoff).isEmpty():
        numbered = numbered.unionByName(
            _number_duplicates(stage(joined.filter(spans_cutoff), "mix-copies"))
        )

    sampled_words = _sampled_word_count(size, epochs, remaining_budget, col("_copy"))
    remaining_words = explode(sequence(sampled_words, lit(1), -size))
    text = when(col("_words") >= size, col("text")).otherwise(
        _truncate_to_words(col("_words"))
    )
    mixed = (
        numbered.filter(sampled_words > 0)
        .withColumn("_words", remaining_words)
        .withColumn("text", text)
    )
    return restore_columns(mixed, docs)


def _with_duplicate_key(docs: DataFrame) -> DataFrame:
    null_safe_source = coalesce(concat(lit("="), col("source").cast("string")), lit(""))
    return with_row_key(
        alias_passthrough_columns(docs, "doc_id", "text", "source")
    ).withColumn("_source", null_safe_source)


def _build_sampling_plan(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Build a sampling plan with one row per duplicate group.

    ``copies`` is the group's row count, and ``left`` is the word budget remaining when the final
    epoch reaches it.
    """
    size = (
        coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0))
        .cast("long")
        .alias("size")
    )
    doc_sizes = _with_duplicate_key(docs).select(
        *_DUPLICATE_KEY, "doc_id", "source", size
    )
    doc_sizes = stage(
        doc_sizes.groupBy(doc_sizes.columns).agg(count("*").alias("copies")),
        "mix-sizes",
    )
    group_words = col("size") * col("copies")
    sources = doc_sizes.groupBy("_source", "source").agg(
        F.sum(group_words).alias("source_size"),
        ceil(count("*") / mixture.docs_per_range).alias("ranges"),
    )
    budgets = stage(_with_budgets(sources, mixture).drop("source"), "mix-budgets")

    sort_key = shiftrightunsigned(xxhash64(lit(mixture.seed), *ROW_KEY), 12) / 2**52
    keyed = doc_sizes.join(budgets, "_source").withColumn("key", sort_key)
    keyed = keyed.withColumn("range", floor(col("key") * col("ranges")))
    range_totals = keyed.groupBy("_source", "range").agg(
        F.sum(group_words).alias("words")
    )
    range_offset = _exclusive_running_sum(
        col("words"), Window.partitionBy("_source").orderBy("range")
    )
    local_offset = _exclusive_running_sum(
        group_words, Window.partitionBy("_source", "range").orderBy("key", *ROW_KEY)
    )
    with_offsets = keyed.join(
        range_totals.select("_source", "range", range_offset.alias("base")),
        ["_source", "range"],
    )
    return with_offsets.withColumn(
        "left", col("last_epoch") - col("base") - local_offset
    )


def _with_budgets(sources: DataFrame, mixture: Mixture) -> DataFrame:
    """Add each source's ``target``, split into full ``epochs`` and a ``last_epoch`` word count.

    Uses water-filling: sources saturate in order of capacity divided by weight. For each source,
    assuming all earlier ones are saturated gives a words-per-weight level for the rest, and the
    true level is the maximum of these. The unpartitioned windows process only one row per source.
    """
    size = col("source_size")
    weight = col("weight")
    capacity = mixture.max_epochs * size
    global_window = Window.partitionBy()
    saturation_window = Window.orderBy(
        try_divide(capacity, weight).asc_nulls_last(), "_source"
    )
    remaining_words = mixture.share * F.sum(size).over(
        global_window
    ) - _exclusive_running_sum(capacity, saturation_window)
    remaining_weight = F.sum(weight).over(
        saturation_window.rowsBetween(0, Window.unboundedFollowing)
    )
    words_per_weight = coalesce(F.max("level").over(global_window), lit(0.0))
    budget = F.round("target").cast("long")
    epoch_size = greatest(size, lit(1))
    return (
        sources.withColumn("weight", _source_weight(mixture.weights))
        .withColumn("level", try_divide(remaining_words, remaining_weight))
        .withColumn("target", least(capacity.cast("double"), words_per_weight * weight))
        .withColumn("epochs", call_function("div", budget, epoch_size))
        .withColumn("last_epoch", budget % epoch_size)
        .drop("level", "weight")
    )


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    source = col("source").cast("string")
    if isinstance(weights, Mapping):
        cases = [
            when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return coalesce(*cases, lit(0.0))
    rank = row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
    return get(lit(list(map(float, weights))), rank % len(weights))


def _number_duplicates(df: DataFrame) -> DataFrame:
    """Add ``_copy``, a one-based row number within each duplicate group, to a staged table.

    Rows are counted per file chunk to avoid skew, since one group may be a large part of the corpus.
    """
    row_index = col("_metadata.row_index")
    chunk = struct(col("_metadata.file_path"), shiftright(row_index, 12).alias("rows"))
    chunked = df.withColumns({"_stretch": chunk, "_position": row_index})
    keys = [*_DUPLICATE_KEY, "_stretch"]
    chunk_offset = _exclusive_running_sum(
        count("*"), Window.partitionBy(*_DUPLICATE_KEY).orderBy("_stretch")
    )
    copy_number = col("_base") + row_number().over(
        Window.partitionBy(*keys).orderBy("_position")
    )
    with_offsets = chunked.join(
        chunked.groupBy(*keys).agg(chunk_offset.alias("_base")), keys
    )
    return with_offsets.withColumn("_copy", copy_number).drop(
        "_stretch", "_position", "_base"
    )


def _exclusive_running_sum(value: Column, window_spec) -> Column:
    return (
        F.sum(value).over(window_spec.rowsBetween(Window.unboundedPreceding, 0)) - value
    )


def _sampled_word_count(
    size: Column, epochs: Column, remaining_budget: Column, copy_number: Column
) -> Column:
    return epochs * size + greatest(
        lit(0), least(size, remaining_budget - (copy_number - 1) * size)
    )


def _truncate_to_words(max_words: Column) -> Column:
    words_with_whitespace = regexp_extract_all(
        "text", lit(rf"[\x20\x09-\x0D]*+{WORD_PATTERN}"), 0
    )
    return array_join(F.slice(words_with_whitespace, 1, max_words.cast("int")), "")
