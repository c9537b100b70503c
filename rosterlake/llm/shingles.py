"""Compute each document's shingle set and each shingle's document frequency.

Documents are hash-partitioned into shards of bounded size. Each shard pre-aggregates its counts, so
a shingle present in every document costs one entry per shard. The counts are shuffled to buckets in
packed blocks. Each bucket sums them and returns results only for shingles that occur more than once.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, octet_length

from rosterlake.llm import frames
from rosterlake.llm.frames import ROW_KEY
from rosterlake.llm.hashing import combine_hashes, hash_strings, split_words
from rosterlake.llm.ragged import Ragged, ranges, run_start_mask, to_contiguous_array

_SHARD_BYTES = 8 * 2**20
# Per-row overhead added to the text size, so that shards of tiny texts are also bounded.
_ROW_BYTES = 64
_SHARDS_PER_BUCKET = 3
_HALF_WIDTH_BITS = np.uint64(32)

_COUNT_SCHEMA = "bucket int, shard int, slots binary, counts binary"
_LEVEL_SCHEMA = "bucket int, shard int, slots binary, levels binary"
_PROFILE_SCHEMA = (
    f"{ROW_KEY[0]} long, {ROW_KEY[1]} long, doc_id long, copies long, "
    "size long, digest binary, tokens binary, levels binary"
)


def shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return the sorted, distinct 64-bit shingle hashes of each text after ASCII lowercasing.

    A text with fewer than ``width`` words produces one shingle of all its words, or none if empty.
    """
    words, vocabulary = split_words(pc.ascii_lower(texts))
    pad_positions = np.repeat(words.bounds[1:], width - 1)
    padded = np.insert(hash_strings(vocabulary)[words.values], pad_positions, 0)
    hashes = combine_hashes(
        *(padded[offset : len(padded) - width + 1 + offset] for offset in range(width))
    )
    counts = np.maximum(words.lengths - width + 1, np.sign(words.lengths))
    starts = words.bounds[:-1] + (width - 1) * np.arange(len(counts))
    shingles = Ragged.from_lengths(hashes[ranges(starts, counts)], counts)
    for row in shingles.rows():
        row.sort()
    row_ids = shingles.owners()
    distinct_mask = run_start_mask(shingles.values, row_ids)
    return Ragged.from_owners(
        shingles.values[distinct_mask], row_ids[distinct_mask], len(counts)
    )


def profile_documents(
    docs: DataFrame, width: int, min_shared_fraction: Fraction
) -> DataFrame:
    """Materialize each distinct row's key, ``doc_id``, ``copies`` and shingle set ``size``.

    A set gets a 128-bit ``digest`` if at least ``min_shared_fraction`` of its shingles also occur
    elsewhere. In at least one row per digest, ``tokens`` holds the sorted shared shingles and
    ``levels`` holds the integer log2 of their document frequencies.
    """
    texts, total_bytes = _deduplicate_with_counts(frames.select_texts(docs))
    num_shards = frames.compute_num_partitions(texts, total_bytes, _SHARD_BYTES)
    num_buckets = frames.compute_num_partitions(texts, num_shards, _SHARDS_PER_BUCKET)
    sharded = frames.with_row_key(texts).withColumn(
        "shard", frames.hash_partition_id(num_shards, *ROW_KEY)
    )
    by_shard = frames.group_by_partition(sharded, "shard", num_shards)

    counts = by_shard.applyInArrow(
        lambda shard: _count(shard, width, num_buckets), _COUNT_SCHEMA
    )
    slot_levels = frames.group_by_partition(counts, "bucket", num_buckets).applyInArrow(
        _aggregate_bucket_counts, _LEVEL_SCHEMA
    )
    with frames.staged(slot_levels, "shingle-counts") as slot_levels:
        profiles = by_shard.cogroup(
            frames.group_by_partition(slot_levels, "shard", num_shards)
        ).applyInArrow(
            lambda shard, shard_levels: _profile_shard(
                shard, shard_levels, width, num_buckets, min_shared_fraction
            ),
            _PROFILE_SCHEMA,
        )
        return frames.stage(profiles, "shingle-profiles")


def _deduplicate_with_counts(texts: DataFrame) -> tuple[DataFrame, int | None]:
    """Return distinct rows with a ``copies`` count, and the estimated input size in bytes.

    Deduplicating prevents a heavily repeated row from skewing a shard.
    """
    estimated_bytes = F.sum(octet_length("text") + _ROW_BYTES).alias("bytes")
    stats_by_id = texts.groupBy("doc_id").agg(estimated_bytes, count("*").alias("rows"))
    total_bytes, has_duplicate_ids = stats_by_id.agg(
        F.sum("bytes"), F.max("rows") > 1
    ).first()
    if has_duplicate_ids:
        return (
            texts.groupBy("doc_id", "text").agg(count("*").alias("copies")),
            total_bytes,
        )
    return texts.withColumn("copies", lit(1).cast("long")), total_bytes


def _compute_slots(tokens: np.ndarray, num_buckets: int) -> np.ndarray:
    """Pack a bucket number into the high half of each slot and 32 token bits into the low half.

    Colliding tokens are counted together. This can only overcount, and does so equally in all shards.
    """
    return (
        (tokens >> _HALF_WIDTH_BITS) % np.uint64(num_buckets) << _HALF_WIDTH_BITS
    ) | tokens.astype(np.uint32)


def _blocks(
    key_name: str, keys: np.ndarray, **columns: np.ndarray
) -> dict[str, pa.Array]:
    """Build one row per run of equal ``keys``, with each column's values packed as bytes."""
    run_starts = np.flatnonzero(run_start_mask(keys))
    bounds = np.append(run_starts, len(keys))
    packed = {
        name: Ragged(values, bounds).to_binary() for name, values in columns.items()
    }
    return {key_name: pa.array(keys[run_starts], pa.int32()), **packed}


def _count(shard: pa.Table, width: int, num_buckets: int) -> pa.Table:
    tokens = shingle_sets(to_contiguous_array(shard["text"]), width).values
    slots, counts = np.unique(_compute_slots(tokens, num_buckets), return_counts=True)
    blocks = _blocks(
        "bucket",
        slots >> _HALF_WIDTH_BITS,
        slots=slots.astype(np.uint32),
        counts=counts.astype(np.uint32),
    )
    return pa.table(
        {**blocks, "shard": pa.repeat(shard["shard"][0], len(blocks["bucket"]))}
    )


def _aggregate_bucket_counts(bucket: pa.Table) -> pa.Table:
    slots = Ragged.of(bucket["slots"], np.uint32)
    counts = Ragged.of(bucket["counts"], np.uint32)
    # Sorting packed (slot, position) values is several times faster than an argsort.
    packed = (slots.values.astype(np.uint64) << _HALF_WIDTH_BITS) | np.arange(
        len(slots.values), dtype="u8"
    )
    packed.sort()
    positions = packed.astype(np.uint32)
    run_starts = np.flatnonzero(run_start_mask(packed >> _HALF_WIDTH_BITS))
    totals = np.add.reduceat(counts.values[positions], run_starts, dtype=np.int64)
    levels = np.empty(len(positions), np.uint8)
    levels[positions] = np.repeat(
        np.frexp(totals)[1] - 1, np.diff(run_starts, append=len(positions))
    )

    shared_indices = np.flatnonzero(levels)
    shard_ids = bucket["shard"].to_numpy()[
        np.searchsorted(slots.bounds, shared_indices, "right") - 1
    ]
    blocks = _blocks(
        "shard",
        shard_ids,
        slots=slots.values[shared_indices],
        levels=levels[shared_indices],
    )
    return pa.table(
        {**blocks, "bucket": pa.repeat(bucket["bucket"][0], len(blocks["shard"]))}
    )


def _look_up_levels(slots: np.ndarray, slot_levels: pa.Table) -> np.ndarray:
    """Return each slot's frequency level, or 0 if it is missing from ``slot_levels``."""
    if not len(slot_levels):
        return np.zeros(len(slots), np.uint8)
    slot_levels = slot_levels.sort_by("bucket")
    low_bits = Ragged.of(slot_levels["slots"], np.uint32)
    known_slots = (
        slot_levels["bucket"].to_numpy().astype(np.uint64)[low_bits.owners()]
        << _HALF_WIDTH_BITS
    ) | low_bits.values
    positions = np.minimum(np.searchsorted(known_slots, slots), len(known_slots) - 1)
    return Ragged.of(slot_levels["levels"]).values[positions] * (
        known_slots[positions] == slots
    )


def _profile_shard(
    shard: pa.Table,
    slot_levels: pa.Table,
    width: int,
    num_buckets: int,
    min_shared_fraction: Fraction,
) -> pa.Table:
    shingles = shingle_sets(to_contiguous_array(shard["text"]), width)
    all_levels = Ragged(
        _look_up_levels(_compute_slots(shingles.values, num_buckets), slot_levels),
        shingles.bounds,
    )
    rows, seen_digests = [], set()
    for tokens, levels in zip(shingles.rows(), all_levels.rows()):
        shared_indices = np.flatnonzero(levels)
        if not len(shared_indices) or len(shared_indices) < min_shared_fraction * len(
            tokens
        ):
            rows.append((None, None, None))
        elif (digest := xxhash.xxh3_128_digest(tokens)) in seen_digests:
            rows.append((digest, None, None))
        else:
            seen_digests.add(digest)
            rows.append(
                (
                    digest,
                    tokens[shared_indices].tobytes(),
                    levels[shared_indices].tobytes(),
                )
            )
    result = shard.select([*ROW_KEY, "doc_id", "copies"])
    result = result.append_column("size", pa.array(shingles.lengths))
    for name, column in zip(("digest", "tokens", "levels"), zip(*rows)):
        result = result.append_column(name, pa.array(column, pa.binary()))
    return result
