"""Find and remove every passage that occurs more than once in a corpus.

A suffix array of the whole corpus would not fit in one task, so it is partitioned by content:

1. Split texts into segments such that identical windows share an anchor. Only fingerprints are
   shuffled, and segments whose anchor occurs once (the majority) are filtered out.
2. Deduplicate identical segments into one variant, so a passage in a million documents is sorted once.
3. Partition variants by anchor. Each task builds an enhanced suffix array of its variants and
   extracts the maximal repeats from the interval tree.
4. Split skewed anchors that have too many variants: rerun the same steps on their variants with
   whole windows as anchors, which leaves one variant per anchor.

Segments are shorter than twice the minimum length, so a longer passage is found as a chain of
overlapping repeats. That suffices for exact removal; for reporting, the chain is extended into one
group. For removal, a variant's repeats are merged within its task, so each copy joins to one span
instead of a list. Segments are treated as equal if their 64-bit anchors and 64-bit content hashes match.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    floor,
    get,
    inline,
    length,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from rosterlake.llm import frames
from rosterlake.llm.frames import ROW_KEY, stage, staged
from rosterlake.llm.ragged import (
    Ragged,
    bounded_batches,
    ranges,
    run_start_mask,
    iter_bounded_slices,
)
from rosterlake.llm.repeat_chains import extend_groups
from rosterlake.llm.segments import Segments, cut_segments
from rosterlake.llm.suffix_array import (
    SuffixArray,
    build_suffix_array,
    find_maximal_repeats,
    longest_maximal_repeats,
)
from rosterlake.operators.narrowing import prefilter_by_keys
from rosterlake.session import default_setting

_VARIANT_KEY = ["anchor", "content"]
_PASSTHROUGH_COLUMNS = [*ROW_KEY, "copies"]
_SEGMENT_SCHEMA = ", ".join(
    f"{name} long" for name in (*_PASSTHROUGH_COLUMNS, *Segments._fields[1:])
)
_REPEAT_FIELDS = ["start", "length", "group_id"]

_BATCH_BYTES = 8 * 2**20
_BLOCKS_PER_BATCH = 16
_VARIANTS_PER_TASK = 30_000
_SUFFIXES_PER_ARRAY = 30_000

# A Python worker does not read while writing, so its socket can stall if both directions are full.
# Size text batches so that their segments, or single windows, normally fit in the socket buffer.
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SEGMENT_ARROW_BATCH_BYTES = 2**19
_WINDOW_ARROW_BATCH_BYTES = 2**15


@dataclass(frozen=True)
class RepeatSearchSettings:
    """Settings for finding repeats of at least ``min_length`` UTF-8 bytes.

    The other settings affect performance but never which bytes are found: an anchor covers
    ``anchor_share`` of that length, and anchors with more than ``max_variants`` variants are split.
    """

    min_length: int = 200
    anchor_share: float = 0.36
    max_variants: int = 512

    def __post_init__(self):
        if self.min_length < 1 or not 0 < self.anchor_share <= 1:
            raise ValueError(
                "min_length must be positive, and anchor_share above 0 and up to 1"
            )


class _RepeatStrategy(NamedTuple):
    """Strategy to extract repeats from a suffix array (``read``) and aggregate windows (``gather``)."""

    data_type: str
    read: Callable[[Ragged, SuffixArray, int], tuple[np.ndarray, pa.Array]]
    gather: Callable[[], Column]


def repeat_groups(
    docs: DataFrame, search: RepeatSearchSettings = RepeatSearchSettings()
) -> DataFrame:
    """Return all occurrences of maximal repeats: ``group_id``, ``length``, ``doc_id``, ``start``.

    No group can be extended on either side without losing an occurrence. Every repeated string of
    the minimum length has a group with exactly its occurrences, however long that group is.

    Repeats never cross documents, but may occur twice in one and may overlap. Null and short texts
    have none. Duplicate rows count as repeats; null ids are kept; other columns are ignored.
    """
    texts = _to_keyed_bytes(docs)
    repeats = _find_segment_repeats(texts, search, _LIST_STRATEGY)
    repeats = repeats.select(*ROW_KEY, inline(_to_absolute_repeats()))
    occurrences = extend_groups(stage(repeats, "repeat-occurrences"), texts)
    doc_ids = (
        frames.with_row_key(frames.select_texts(docs))
        .select(*ROW_KEY, "doc_id")
        .distinct()
    )
    with_doc_ids = frames.join_aggregate(occurrences, doc_ids, ROW_KEY)
    return with_doc_ids.select("group_id", "length", "doc_id", "start")


def find_repeated_spans(
    docs: DataFrame, search: RepeatSearchSettings = RepeatSearchSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, repeated ``spans`` and remaining bytes (``kept``).

    Spans are maximal byte ranges ``[start, end)`` and cover every occurrence, including the first.
    Null text is treated as empty, and empty input returns no rows. Otherwise, the rules of
    :func:`repeat_groups` apply.
    """
    remaining_text = _apply_to_bytes(
        "text", lambda data: _remove_spans(data, col("_spans"))
    )
    return _with_spans(frames.select_texts(docs), search).select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        col("_spans").alias("spans"),
        remaining_text.cast("binary").alias("kept"),
    )


def remove_repeats(
    docs: DataFrame, search: RepeatSearchSettings = RepeatSearchSettings()
) -> DataFrame:
    """Remove the spans found by :func:`find_repeated_spans` from ``text``, preserving all columns.

    Characters partly covered by a span are removed entirely. Rows that lose all their text are
    dropped; null and empty texts are left unchanged.
    """
    has_no_repeats = size("_spans") == 0
    remaining_text = _apply_to_bytes(
        "text",
        lambda data: _remove_spans(
            data, _align_to_char_boundaries(data, col("_spans"))
        ),
    )
    text = when(has_no_repeats, col("text")).otherwise(remaining_text)
    cleaned = _with_spans(
        frames.alias_passthrough_columns(docs, "doc_id", "text"), search
    ).withColumn("text", text)
    return frames.restore_columns(
        cleaned.filter(has_no_repeats | (col("text") != "")), docs
    )


def _with_spans(docs: DataFrame, search: RepeatSearchSettings) -> DataFrame:
    """Add a ``_spans`` column with the maximal repeated byte ranges of each text."""
    start, end = (col("start") + col("repeats")[field] for field in ("start", "end"))
    # Repeats that start less than min_length apart overlap, so each bucket of starts forms one span.
    partial_spans = (
        _find_segment_repeats(_to_keyed_bytes(docs), search, _MERGE_STRATEGY)
        .select(*ROW_KEY, start.alias("start"), end.alias("end"))
        .groupBy(*ROW_KEY, floor(col("start") / search.min_length))
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "part"
            )
        )
        .groupBy(*ROW_KEY)
        .agg(sort_array(collect_list("part")).alias("parts"))
    )

    def has_gap_before(index: Column) -> Column:
        has_gap = get("parts", index)["start"] > get("parts", index - 1)["end"]
        return coalesce(has_gap, lit(True))

    spans = zip_with(
        F.filter("parts", lambda _, index: has_gap_before(index)),
        F.filter("parts", lambda _, index: has_gap_before(index + 1)),
        lambda first, last: struct(
            first["start"].alias("start"), last["end"].alias("end")
        ),
    )
    spans = stage(partial_spans.select(*ROW_KEY, spans.alias("_spans")), "repeat-spans")
    joined = frames.with_row_key(docs).join(spans, ROW_KEY, "left")
    return joined.withColumn("_spans", coalesce("_spans", F.array()))


def _apply_to_bytes(column: str, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to a column's bytes so that it can slice them repeatedly without full copies.

    Spark copies a whole binary column each time a lambda reads it, but not a lambda's argument.
    """
    return transform(F.array(col(column).cast("binary")), func)[0]


def _remove_spans(data: Column, spans: Column) -> Column:
    """Remove ``spans`` from ``data`` and return a string of exactly the remaining bytes."""
    remaining_slices = zip_with(
        array_prepend(spans["end"], lit(0).cast("long")),
        array_append(spans["start"], length(data).cast("long")),
        lambda start, end: substring(data, start + 1, end - start).cast("string"),
    )
    return array_join(remaining_slices, "")


def _align_to_char_boundaries(data: Column, spans: Column) -> Column:
    """Widen each span to the nearest UTF-8 character boundaries in ``data``."""

    def find_boundary(position: Column, direction: int) -> Column:
        offsets = [position + direction * distance for distance in range(4)]
        continuation_flags = [
            substring(data, offset + 1, 1).between(b"\x80", b"\xbf")
            for offset in offsets
        ]
        return coalesce(
            *(
                when(~is_continuation, offset)
                for offset, is_continuation in zip(offsets, continuation_flags)
            )
        )

    def widen_span(span: Column) -> Column:
        return struct(
            find_boundary(span["start"], -1).alias("start"),
            find_boundary(span["end"], 1).alias("end"),
        )

    return transform(spans, widen_span)


def _to_absolute_repeats() -> Column:
    """Convert the start offsets in ``repeats`` from segment-relative to text-relative."""
    return transform(
        "repeats", lambda r: r.withField("start", r["start"] + col("start"))
    )


def _to_keyed_bytes(docs: DataFrame) -> DataFrame:
    return frames.with_row_key(frames.select_texts(docs)).select(
        *ROW_KEY,
        lit(1).cast("long").alias("copies"),
        col("text").cast("binary").alias("data"),
    )


def _find_segment_repeats(
    texts: DataFrame, search: RepeatSearchSettings, strategy: _RepeatStrategy
) -> DataFrame:
    """Return the row key, ``start`` and segment-relative ``repeats`` of each segment with repeats."""
    raw_segments = texts.mapInArrow(partial(_segment_batches, search), _SEGMENT_SCHEMA)
    arrow_batch_bytes = (
        _SEGMENT_ARROW_BATCH_BYTES
        if search.anchor_share < 1
        else _WINDOW_ARROW_BATCH_BYTES
    )
    with (
        default_setting(
            texts.sparkSession, _ARROW_BATCH_BYTES_CONF, str(arrow_batch_bytes)
        ),
        staged(raw_segments, "repeat-segments") as segments,
    ):
        anchors = (
            segments.groupBy("anchor")
            .agg(F.sum("copies").alias("seen"))
            .filter("seen > 1")
        )
        with staged(anchors.drop("seen"), "repeat-anchors") as anchors:
            candidates = stage(
                prefilter_by_keys(segments, anchors, ["anchor"]), "repeat-candidates"
            )

    with staged(_fetch_variants(texts, candidates), "repeat-variants") as variants:
        is_skewed = (col("variants") > search.max_variants) & lit(
            search.anchor_share < 1
        )
        num_partitions = frames.compute_num_partitions(
            variants, variants.count(), _VARIANTS_PER_TASK
        )
        partitioned = variants.filter(~is_skewed).withColumn(
            "part", frames.hash_partition_id(num_partitions, "anchor")
        )
        repeats = frames.group_by_partition(
            partitioned, "part", num_partitions
        ).applyInArrow(
            lambda table: _scan_anchors(table, search.min_length, strategy),
            f"anchor long, content long, repeats {strategy.data_type}",
        )
        repeats = stage(repeats, "repeat-groups")
        if not variants.filter(is_skewed).isEmpty():
            repeats = repeats.unionByName(
                _scan_skewed_anchors(variants.filter(is_skewed), search, strategy)
            )
    return candidates.join(repeats, _VARIANT_KEY).select(*ROW_KEY, "start", "repeats")


def _fetch_variants(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each distinct segment's ``data`` and ``copies``, and its anchor's ``variants`` count."""
    variants = candidates.groupBy(*_VARIANT_KEY).agg(
        F.sum("copies").alias("copies"),
        F.min(struct(*ROW_KEY, "start", "length")).alias("first"),
    )
    with staged(variants, "repeat-firsts") as variants:
        anchor_counts = variants.groupBy("anchor").agg(
            count("*").alias("variants"), F.sum("copies").alias("seen")
        )
        request = struct(
            *_VARIANT_KEY, "copies", "variants", "first.start", "first.length"
        )
        requests = (
            frames.join_aggregate(
                variants, anchor_counts.filter("seen > 1").drop("seen"), "anchor"
            )
            .groupBy(*(col("first")[name].alias(name) for name in ROW_KEY))
            .agg(collect_list(request).alias("requests"))
        )
        requests = stage(requests, "repeat-requests")
    joined = prefilter_by_keys(texts, requests, ROW_KEY).join(requests, ROW_KEY)
    joined = joined.select("data", inline("requests"))
    data = substring("data", col("start") + 1, col("length")).alias("data")
    return joined.select(*_VARIANT_KEY, "copies", "variants", data).dropDuplicates(
        _VARIANT_KEY
    )


def _scan_skewed_anchors(
    variants: DataFrame, search: RepeatSearchSettings, strategy: _RepeatStrategy
) -> DataFrame:
    variant_texts = variants.select(*_VARIANT_KEY, "copies", "data").toDF(
        *_PASSTHROUGH_COLUMNS, "data"
    )
    window_repeats = _find_segment_repeats(
        variant_texts, replace(search, anchor_share=1), strategy
    )
    variant_repeats = window_repeats.groupBy(*ROW_KEY).agg(strategy.gather())
    return stage(variant_repeats.toDF(*_VARIANT_KEY, "repeats"), "crowded-repeats")


def _segment_batches(
    search: RepeatSearchSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    gram = max(1, round(search.min_length * search.anchor_share))
    for batch in bounded_batches(batches, "data", _BATCH_BYTES):
        blocks = cut_segments(Ragged.of(batch["data"]), search.min_length, gram)
        for block_batch in batched(blocks, _BLOCKS_PER_BATCH):
            rows, *segment_columns = map(np.concatenate, zip(*block_batch))
            passthrough_columns = batch.select(_PASSTHROUGH_COLUMNS).take(rows).columns
            yield pa.record_batch(
                [*passthrough_columns, *segment_columns],
                [*_PASSTHROUGH_COLUMNS, *Segments._fields[1:]],
            )


def _scan_anchors(
    variants: pa.Table, min_length: int, strategy: _RepeatStrategy
) -> pa.Table:
    """Find repeats in a task's variants, building one suffix array per batch of whole anchors."""
    variants = variants.sort_by("anchor")
    anchor_starts = np.flatnonzero(run_start_mask(variants["anchor"].to_numpy()))
    window_counts = np.add.reduceat(
        Ragged.of(variants["data"]).lengths - min_length + 1, anchor_starts
    )
    bounds = np.append(anchor_starts, len(variants))
    return pa.concat_tables(
        _scan_variants(
            variants[bounds[anchor_slice.start] : bounds[anchor_slice.stop]],
            min_length,
            strategy,
        )
        for anchor_slice in iter_bounded_slices(window_counts, _SUFFIXES_PER_ARRAY)
    )


def _scan_variants(
    variants: pa.Table, min_length: int, strategy: _RepeatStrategy
) -> pa.Table:
    strings = Ragged.of(variants["data"])
    # Copies of a variant share every preceding byte except at offset 0, so duplicating the first
    # suffix represents all copies. An anchor's only variant needs no later suffixes.
    window_counts = np.where(
        variants["variants"].to_numpy() > 1, strings.lengths - min_length + 1, 1
    )
    has_duplicates = (variants["copies"].to_numpy() > 1).astype(np.int64)
    string_ids = np.repeat(np.arange(len(variants)), window_counts + has_duplicates)
    offsets = np.maximum(ranges(-has_duplicates, window_counts + has_duplicates), 0)

    matched_ids, repeats = strategy.read(
        strings, build_suffix_array(strings, string_ids, offsets), min_length
    )
    return (
        variants.select(_VARIANT_KEY)
        .take(matched_ids)
        .append_column("repeats", repeats)
    )


def _list_repeats(
    strings: Ragged, array: SuffixArray, min_length: int
) -> tuple[np.ndarray, pa.Array]:
    """Return the indices of strings with maximal repeats, and the list of repeats in each."""
    occurrences = find_maximal_repeats(strings, array, min_length)
    distinct_mask = run_start_mask(*occurrences)
    string_ids, counts = np.unique(
        occurrences.string[distinct_mask], return_counts=True
    )
    repeats = pa.StructArray.from_arrays(
        [column[distinct_mask] for column in occurrences[1:]], _REPEAT_FIELDS
    )
    return string_ids, Ragged.from_lengths(repeats, counts).to_lists()


def _merge_repeats(
    strings: Ragged, array: SuffixArray, min_length: int
) -> tuple[np.ndarray, pa.Array]:
    """Return the indices of strings with maximal repeats, and one merged span for each.

    One span is enough because all repeats within a segment overlap.
    """
    repeat_lengths = longest_maximal_repeats(array, min_length)
    suffix_indices = np.flatnonzero(repeat_lengths)
    starts = strings.lengths
    ends = np.zeros_like(strings.lengths)
    np.minimum.at(starts, array.string[suffix_indices], array.offset[suffix_indices])
    np.maximum.at(
        ends,
        array.string[suffix_indices],
        array.offset[suffix_indices] + repeat_lengths[suffix_indices],
    )
    string_ids = np.flatnonzero(ends)
    return string_ids, pa.StructArray.from_arrays(
        [starts[string_ids], ends[string_ids]], ["start", "end"]
    )


_LIST_STRATEGY = _RepeatStrategy(
    "array<struct<start: long, length: long, group_id: long>>",
    _list_repeats,
    lambda: flatten(collect_list(_to_absolute_repeats())),
)
_MERGE_STRATEGY = _RepeatStrategy(
    "struct<start: long, end: long>",
    _merge_repeats,
    lambda: struct(
        F.min(col("start") + col("repeats.start")).alias("start"),
        F.max(col("start") + col("repeats.end")).alias("end"),
    ),
)
