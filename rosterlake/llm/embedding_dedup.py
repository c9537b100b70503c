"""Cluster near-duplicate embeddings with an exact cosine similarity join over quantized tiles.

Identical vectors are deduplicated first. Each label's remaining vectors are hash-partitioned into
blocks, and each block pair is compared in one task, which spreads a skewed label across many tasks.
Blocks are large because each vector is shuffled once per block of its label; the task splits them
into small tiles and multiplies their int8 codes. Each vector's quantization error bounds how far
that product can be from the true cosine, so only candidate pairs that could meet the threshold are
recomputed in double precision. A task emits one row per matched vector rather than per pair.
"""

from collections.abc import Iterator
from itertools import combinations_with_replacement, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    xxhash64,
)

from rosterlake.llm import frames, vectors
from rosterlake.llm.frames import stage
from rosterlake.operators.components import find_component_roots

_INT8_MAX = 127
# Allows for float32 rounding error when deriving the bound from the exact products.
_ROUNDING_MARGIN = 1e-5
_COMPONENTS_PER_RECHECK = 2**20


class QuantizedVectors(NamedTuple):
    """Quantized unit vectors. Each original is ``scale * codes`` plus a residual with norm ``error``."""

    codes: np.ndarray
    scale: np.ndarray
    error: np.ndarray


class _TileSide(NamedTuple):
    """The vectors along one side of a tile. ``places`` holds their row indices in the block pair."""

    places: np.ndarray
    quantized: QuantizedVectors


def quantize(unit_vectors: np.ndarray) -> QuantizedVectors:
    """Quantize unit vectors to ``int8``."""
    scale = np.abs(unit_vectors).max(axis=1) / _INT8_MAX
    codes = np.rint(unit_vectors / scale[:, None]).astype(np.int8)
    error = np.linalg.norm(unit_vectors - scale[:, None] * codes, axis=1)
    return QuantizedVectors(codes, scale.astype(np.float32), error.astype(np.float32))


def cosine_upper_bounds(left: QuantizedVectors, right: QuantizedVectors) -> np.ndarray:
    """Return an upper bound on the cosine similarity of every pair.

    With ``a = a' + e`` and ``b = b' + f``, the product ``ab`` is ``a'b' + eb + a'f``. By
    Cauchy-Schwarz the last two terms are at most ``|e|`` and ``(1 + |e|) |f|``.
    """
    # BLAS only supports floats, so pick a dtype wide enough to represent the integer sums exactly.
    dtype = np.float32 if left.codes.shape[1] * _INT8_MAX**2 < 2**24 else np.float64
    bounds = left.codes.astype(dtype) @ right.codes.astype(dtype).T
    bounds *= left.scale[:, None]
    bounds *= right.scale
    bounds += left.error[:, None] + _ROUNDING_MARGIN
    bounds += right.error * (1 + left.error.max(initial=0))
    return bounds


def group_similar_embeddings(
    df: DataFrame, threshold: float, block_size: int = 32_768, tile_size: int = 1024
) -> DataFrame:
    """Cluster vectors within each ``label``, linking pairs with cosine similarity >= ``threshold``.

    Returns one row per input row with ``vec_id``, ``n_links`` (the number of other rows it matches),
    ``component_id`` (the minimum id in its connected component) and ``kept`` (whether ``vec_id``
    equals ``component_id``).

    A row has no matches if its label is null, or its ``embedding`` is null, zero or contains a null
    or non-finite value. Vectors of different dimensions never match. Rows with null or duplicate ids
    are matched normally. Other columns are ignored, and empty input produces empty output.
    ``block_size`` and ``tile_size`` are vector counts and affect only performance.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must be a cosine")
    df = df.select(col("vec_id").cast("long"), "label", "embedding")
    is_valid = col("label").isNotNull() & vectors.is_valid_vector("embedding")
    distinct = df.filter(is_valid).groupBy("label", "embedding")
    distinct = distinct.agg(
        count("*").alias("copies"), F.min("vec_id").alias("least_id")
    )
    nodes = stage(
        distinct.withColumn("node", monotonically_increasing_id()), "distinct-vectors"
    )

    links = stage(_link_blocks(nodes, threshold, block_size, tile_size), "vector-links")
    members = (
        df.filter(is_valid).join(nodes, ["label", "embedding"]).select("vec_id", "node")
    )
    clustered_df = frames.join_aggregate(
        members, _compute_node_components(nodes, links), "node"
    )
    invalid_df = df.filter(~is_valid).select("vec_id", lit(0), "vec_id")
    result_df = clustered_df.select("vec_id", "n_links", "component_id").union(
        invalid_df
    )
    return result_df.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def _compute_node_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Compute ``n_links`` and ``component_id`` for each ``node`` without shuffling the embeddings."""
    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    edges = links.select("hub", "node").filter("hub != node")
    node_roots = frames.with_component_root(
        nodes.select("node", "copies", "least_id"), "node", edges
    )
    component_ids = node_roots.groupBy("root").agg(
        F.min("least_id").alias("component_id")
    )
    n_links = (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links")
    joined_df = frames.join_aggregate(node_roots, component_ids, "root").join(
        degrees, "node", "left"
    )
    return joined_df.select("node", n_links, "component_id")


def _link_blocks(
    nodes: DataFrame, threshold: float, block_size: int, tile_size: int
) -> DataFrame:
    keys = ["label", "dims"]
    nodes = nodes.drop("least_id").withColumn("dims", size("embedding"))
    replicated_df = (
        frames.join_aggregate(
            nodes, vectors.compute_block_counts(nodes, keys, block_size, "blocks"), keys
        )
        .withColumn("block", pmod(xxhash64("node"), "blocks"))
        .withColumn("other", vectors.explode_range("blocks"))
        .withColumns(
            {"row": least("block", "other"), "column": greatest("block", "other")}
        )
    )
    return replicated_df.groupBy(*keys, "row", "column").applyInArrow(
        lambda pair: _link_block_pair(pair, threshold, tile_size),
        "node long, links long, hub long",
    )


def _link_block_pair(pair: pa.Table, threshold: float, tile_size: int) -> pa.Table:
    """Return the matching row count and local component root of each matched node in a block pair."""
    matrix = vectors.as_matrix(pair["embedding"])
    nodes = pair["node"].to_numpy()
    copies = pair["copies"].to_numpy()
    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for left_side, right_side in _iter_tiles(pair, matrix, tile_size):
        candidates = (
            cosine_upper_bounds(left_side.quantized, right_side.quantized) >= threshold
        )
        if left_side is right_side:
            candidates = np.triu(candidates, 1)
        rows = candidates.any(axis=1)
        cols = candidates.any(axis=0)
        if rows.any():
            left = left_side.places[rows]
            right = right_side.places[cols]
            matches = _recheck_candidates(
                matrix[left], matrix[right], candidates[rows][:, cols], threshold
            )
            link_counts[left] += matches @ copies[right]
            link_counts[right] += copies[left] @ matches
            roots = _merge_components(roots, left, right, matches)
    return pa.table({"node": nodes, "links": link_counts, "hub": nodes[roots]}).filter(
        link_counts > 0
    )


def _iter_tiles(
    pair: pa.Table, matrix: np.ndarray, tile_size: int
) -> Iterator[tuple[_TileSide, _TileSide]]:
    """Iterate over tiles that cover each vector pair once, across two blocks or within one."""

    def iter_tile_sides(block: int) -> Iterator[_TileSide]:
        block_indices = np.flatnonzero(pair["block"].to_numpy() == block)
        for start in range(0, len(block_indices), tile_size):
            indices = block_indices[start : start + tile_size]
            scaled = vectors.rescale_vectors(matrix[indices])
            yield _TileSide(
                indices,
                quantize(scaled / np.linalg.norm(scaled, axis=1, keepdims=True)),
            )

    row_block = pair["row"][0].as_py()
    col_block = pair["column"][0].as_py()
    if row_block == col_block:
        return combinations_with_replacement(iter_tile_sides(row_block), 2)
    return product(iter_tile_sides(row_block), iter_tile_sides(col_block))


def _recheck_candidates(
    left: np.ndarray, right: np.ndarray, candidates: np.ndarray, threshold: float
) -> np.ndarray:
    """Return a mask of the candidate pairs that meet the threshold in double precision."""
    left = vectors.rescale_vectors(left)
    right = vectors.rescale_vectors(right)
    if 2 * np.count_nonzero(candidates) > candidates.size:
        # Among near-duplicates most pairs are candidates, so one matmul is faster than gathering them.
        similarities = left @ right.T
    else:
        similarities = np.zeros(candidates.shape)
        pairs = np.argwhere(candidates)
        batch_size = max(1, _COMPONENTS_PER_RECHECK // left.shape[1])
        for rows, cols in (
            pairs[start : start + batch_size].T
            for start in range(0, len(pairs), batch_size)
        ):
            similarities[rows, cols] = vectors.rowwise_dot(left[rows], right[cols])
    similarities /= np.outer(
        np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1)
    )
    return candidates & (similarities >= threshold)


def _merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray, matches: np.ndarray
) -> np.ndarray:
    """Merge the components of matching ``left`` and ``right`` vectors and return the updated roots."""
    # Each vector's first match is enough to connect a near-duplicate cluster, leaving few pairs to merge.
    first_matches = np.zeros_like(matches)
    first_matches[np.arange(len(left)), matches.argmax(axis=1)] = True
    first_matches[matches.argmax(axis=0), np.arange(len(right))] = True
    for edges in (matches & first_matches, matches):
        rows, cols = np.nonzero(edges & (roots[left, None] != roots[right]))
        roots = find_component_roots(roots[left[rows]], roots[right[cols]], len(roots))[
            roots
        ]
    return roots
