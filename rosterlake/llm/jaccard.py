"""Group near-duplicate documents using an exact Jaccard similarity join on word shingles.

1. Count shingle frequencies across the corpus. Documents with too many unique shingles cannot match
   anything, and identical shingle sets are deduplicated.
2. Index each set by its token-combination prefix signatures, which yields no false negatives.
3. Verify each set against its pivots, the most representative sets it shares signatures with. This
   connects most of a near-duplicate group with a few comparisons per set instead of all pairs.
4. Verify every remaining candidate pair that could merge two groups.

Shingles are compared by 64-bit hashes.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    isnull,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from rosterlake.llm import frames
from rosterlake.llm.frames import ROW_KEY, stage, staged
from rosterlake.llm.ragged import Ragged, bounded_batches
from rosterlake.llm.shingles import profile_documents
from rosterlake.llm.signatures import SimilaritySettings, generate_signatures
from rosterlake.operators.latest import newest

_POSTING_SCHEMA = (
    "signature long, reach long, set_no long, size long, typicality double"
)
_PIVOTS_PER_SET = 2
_POSTINGS_PER_SALT = 256
_TOKENS_PER_CELL = 2**23
_BATCH_BYTES = 4 * 2**20


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the group's minimum id) for each row.

    Null texts and texts without words have no shingles and match nothing. Rows with null or
    duplicate ids are matched normally, and a group whose ids are all null has a null
    ``component_id``. Other columns are ignored, and empty input produces empty output.
    """
    rows = _group_documents(docs, similarity).withColumn(
        "copy", explode(sequence(lit(1), "copies"))
    )
    return rows.select("doc_id", "n_shingles", "component_id")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep the full row with the minimum id in each group from :func:`near_duplicate_groups`.

    Null ids sort last, and rows with the same id and text are deduplicated.
    """
    representatives = stage(
        _group_documents(docs, similarity).filter("is_first").select(*ROW_KEY),
        "group-firsts",
    )
    deduplicated = frames.with_row_key(
        frames.alias_passthrough_columns(docs, "doc_id", "text")
    ).dropDuplicates(ROW_KEY)
    return frames.restore_columns(
        deduplicated.join(representatives, ROW_KEY, "left_semi"), docs
    )


def _group_documents(docs: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    profiles = profile_documents(docs, similarity.shingle_words, similarity.threshold)
    sets = profiles.filter(col("tokens").isNotNull()).select(
        "digest", "size", "tokens", "levels"
    )
    sets = sets.dropDuplicates(["digest"]).withColumn(
        "set_no", monotonically_increasing_id()
    )
    sets = stage(sets, "shingle-sets")

    rows = profiles.drop("tokens", "levels").withColumnRenamed("size", "n_shingles")
    clustered = stage(
        rows.join(_find_connected_components(sets, similarity), "digest"), "linked-rows"
    )
    sort_key = struct(isnull("doc_id").alias("unnamed"), *ROW_KEY)
    representatives = clustered.groupBy("root").agg(
        F.min("doc_id").alias("component_id"), F.min(sort_key).alias("first")
    )
    clustered = frames.join_aggregate(clustered, representatives, "root")
    clustered = clustered.withColumn("is_first", sort_key == col("first"))
    singletons = rows.filter(col("digest").isNull())
    singletons = singletons.withColumns(
        {"component_id": col("doc_id"), "is_first": lit(True)}
    )
    return singletons.unionByName(clustered.select(singletons.columns))


def _find_connected_components(
    sets: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return each set's ``digest`` and the ``root`` that identifies its connected component."""
    postings = sets.mapInArrow(partial(_build_postings, similarity), _POSTING_SCHEMA)
    with staged(postings, "signatures") as postings:
        edges = _verify_candidates(_generate_pivot_pairs(postings), sets, similarity)
        roots = stage(
            frames.with_component_root(
                sets.select("digest", "set_no"), "set_no", edges
            ),
            "roots",
        )
        edges = _verify_candidates(
            _generate_cross_group_pairs(postings, roots), sets, similarity
        )
    if edges.isEmpty():
        return roots.select("digest", "root")
    root_edges = roots.select(col("root").alias("hub"), col("set_no").alias("node"))
    edges = edges.unionByName(root_edges.filter("hub != node"))
    return frames.with_component_root(roots.drop("root"), "set_no", edges).select(
        "digest", "root"
    )


def _generate_pivot_pairs(postings: DataFrame) -> DataFrame:
    """Pair each set with the most frequent pivots across its signatures.

    A signature's pivot is the set with the highest ``typicality`` in its posting list.
    """
    pivots = postings.groupBy("signature").agg(
        max_by("set_no", "typicality").alias("hub"), count("*").alias("postings")
    )
    pivots = pivots.filter("postings > 1").drop("postings")
    pairs = frames.join_aggregate(postings, pivots, "signature").filter("set_no != hub")
    pairs = pairs.groupBy("hub", col("set_no").alias("node"), "size").count()
    return newest(pairs, ["node"], ["count", "hub"], _PIVOTS_PER_SET, "rank")


def _generate_cross_group_pairs(postings: DataFrame, roots: DataFrame) -> DataFrame:
    """Return all candidate pairs whose sets belong to different components.

    For each signature, the largest group is excluded from the probe side so it is never joined to
    itself. Long posting lists are salted to limit skew.
    """
    postings = postings.drop("typicality").join(
        roots.select("set_no", "root"), "set_no"
    )
    signature_stats = (
        postings.groupBy("signature", "root")
        .agg(count("*").alias("postings"), F.min("size").alias("size"))
        .groupBy("signature")
        .agg(
            count("*").alias("roots"),
            max_by("root", "postings").alias("largest"),
            F.min("size").alias("least_size"),
            ceil(F.sum("postings") / _POSTINGS_PER_SALT).alias("salts"),
        )
    )
    cross_group = frames.join_aggregate(
        postings, signature_stats.filter("roots > 1"), "signature"
    )
    cross_group = stage(
        cross_group.filter("reach >= least_size"), "contested-signatures"
    )
    indexed = cross_group.withColumn("salt", pmod(xxhash64("set_no"), "salts"))
    all_salts = explode(sequence(lit(0), col("salts") - 1))
    probes = cross_group.filter("root != largest").withColumn("salt", all_salts)
    return (
        probes.alias("a")
        .join(indexed.alias("b"), ["signature", "salt"])
        .filter("b.root = b.largest OR a.root < b.root")
        .filter("a.size <= b.reach AND b.size <= a.reach")
        .select(col("a.set_no").alias("hub"), col("b.set_no").alias("node"), "b.size")
        .distinct()
    )


def _verify_candidates(
    pairs: DataFrame, sets: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return the ``(hub, node)`` pairs that meet the similarity threshold, as a staged table.

    Pairs are hashed into size-bounded partitions by node, and salted by hub if one node's pairs
    would exceed the limit. Each set is shuffled once per partition that needs it, not once per pair.
    """
    pairs = stage(pairs.select("hub", "node", "size"), "candidate-pairs")
    tokens_per_node = pairs.groupBy("node").agg(F.sum(2 * col("size")).alias("tokens"))
    total_tokens, max_tokens = tokens_per_node.agg(
        F.sum("tokens"), F.max("tokens")
    ).first()
    if not total_tokens:
        return pairs.drop("size")
    num_partitions = frames.compute_num_partitions(
        pairs, total_tokens, _TOKENS_PER_CELL
    )
    salt = frames.hash_partition_id(math.ceil(max_tokens / _TOKENS_PER_CELL), "hub")
    pairs = pairs.select(
        "hub",
        "node",
        frames.hash_partition_id(num_partitions, "node", salt).alias("cell"),
    )
    endpoints = pairs.select("cell", explode(array("hub", "node"))).toDF("to", "set_no")
    required_sets = endpoints.distinct().join(
        sets.select("set_no", "size", "tokens"), "set_no"
    )
    cogrouped = frames.group_by_partition(pairs, "cell", num_partitions).cogroup(
        frames.group_by_partition(required_sets, "to", num_partitions)
    )
    edges = cogrouped.applyInArrow(
        lambda pair_table, set_table: _filter_similar_pairs(
            pair_table, set_table, similarity.percent
        ),
        "hub long, node long",
    )
    return stage(edges, "links")


def _build_postings(
    similarity: SimilaritySettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in bounded_batches(batches, "tokens", _BATCH_BYTES):
        tokens, levels = Ragged.of(batch["tokens"], np.uint64), Ragged.of(
            batch["levels"]
        )
        sizes = batch["size"].to_numpy()
        postings = [
            (signatures, max_match_sizes, np.full(len(max_match_sizes), row))
            for row, set_fields in enumerate(
                zip(tokens.rows(), levels.rows(), sizes.tolist())
            )
            for signatures, max_match_sizes in generate_signatures(
                *set_fields, similarity
            )
        ]
        signatures, max_match_sizes, rows = map(np.concatenate, zip(*postings))
        # The score is highest for a set that contains all of its neighbours' tokens and no others.
        typicality = (
            np.add.reduceat(levels.values, levels.bounds[:-1], dtype=float) ** 2 / sizes
        )
        yield pa.record_batch(
            [
                signatures,
                max_match_sizes,
                batch["set_no"].take(rows),
                sizes[rows],
                typicality[rows],
            ],
            ["signature", "reach", "set_no", "size", "typicality"],
        )


def _filter_similar_pairs(pairs: pa.Table, sets: pa.Table, percent: int) -> pa.Table:
    set_ids = sets["set_no"].to_pylist()
    tokens = dict(zip(set_ids, Ragged.of(sets["tokens"], np.uint64).rows()))
    sizes = dict(zip(set_ids, sets["size"].to_pylist()))

    def meets_threshold(hub: int, node: int) -> bool:
        aligned_tokens = tokens[hub].take(
            tokens[hub].searchsorted(tokens[node]), mode="clip"
        )
        intersection_size = np.count_nonzero(aligned_tokens == tokens[node])
        return 100 * intersection_size >= percent * (
            sizes[hub] + sizes[node] - intersection_size
        )

    is_similar = map(
        meets_threshold, pairs["hub"].to_pylist(), pairs["node"].to_pylist()
    )
    return pairs.select(["hub", "node"]).filter(
        np.fromiter(is_similar, bool, len(pairs))
    )
