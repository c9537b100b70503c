"""Test the quantized cosine similarity join against a brute-force pairwise comparison."""

import numpy as np
import pytest

from rosterlake.llm import queries
from rosterlake.llm.embedding_dedup import (
    cosine_upper_bounds,
    group_similar_embeddings,
    quantize,
)
from tests.llm.corpus import (
    INVALID_VECTORS,
    assert_matches_sql,
    embeddings,
    compute_component_ids,
)
from tests.support import to_multiset, collect_rows


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize("dims", [1, 3, 64, 1_500])
def test_cosine_upper_bound_is_valid_and_tight(dims):
    rng = np.random.default_rng(dims)
    unit_vectors = normalize_vectors(rng.standard_t(4, size=(300, dims)))
    quantized = quantize(unit_vectors)
    slack = cosine_upper_bounds(quantized, quantized) - unit_vectors @ unit_vectors.T
    assert quantized.codes.dtype == np.int8
    assert slack.min() >= 0 and np.median(slack) < 0.15


@pytest.mark.parametrize(("block_size", "tile_size"), [(50, 1024), (150, 16)])
def test_groups_across_tiles_match_brute_force(spark, block_size, tile_size):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(20, 12))[rng.integers(20, size=400)]
    vectors = (centroids + 0.35 * rng.normal(size=centroids.shape)).astype(np.float32)
    vectors[:60] = vectors[0]
    labels = rng.choice([0, 0, 0, 1], 400)
    ids = rng.permutation(400).tolist()
    unit_vectors = normalize_vectors(vectors.astype(float))
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(400, dtype=bool)
    )
    component_ids = compute_component_ids(ids, np.argwhere(adjacency))
    expected = zip(
        ids,
        adjacency.sum(axis=1).tolist(),
        component_ids,
        np.equal(ids, component_ids).tolist(),
    )
    embeddings_df = embeddings(spark, zip(ids, vectors.tolist(), labels.tolist()))
    assert to_multiset(
        collect_rows(
            group_similar_embeddings(embeddings_df, 0.93, block_size, tile_size)
        )
    ) == to_multiset(expected)


def test_dense_near_duplicate_group_has_exact_edge_counts(spark):
    rng = np.random.default_rng(2)
    vectors = (1 + 0.24 * rng.normal(size=(600, 24))).astype(np.float32)
    unit_vectors = normalize_vectors(vectors.astype(float))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & ~np.eye(600, dtype=bool)
    assert 0.6 < adjacency.mean() < 0.95
    ids = list(range(600))
    expected = zip(
        ids,
        adjacency.sum(axis=1).tolist(),
        compute_component_ids(ids, np.argwhere(adjacency)),
    )
    embeddings_df = embeddings(spark, zip(ids, vectors.tolist(), [0] * 600))
    assert to_multiset(
        collect_rows(
            group_similar_embeddings(embeddings_df, 0.93, 250, 64).drop("kept")
        )
    ) == to_multiset(expected)


def test_groups_only_valid_vectors_with_matching_label_and_dimension(spark):
    isolated_rows = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(INVALID_VECTORS * 2)
    ]
    isolated_rows += [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
        (22, [1.0, 1.0], 2),
        (23, [1.0], 1),
    ]
    connected_rows = [
        (30, [1e-30, 1e-30], 1),
        *[(31, [1e30, 1e30], 1)] * 2,
        (None, [1.0, 1.1], 1),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id, *_ in isolated_rows]
    expected += [(vec_id, 3, 30, vec_id == 30) for vec_id, *_ in connected_rows]
    assert to_multiset(
        collect_rows(
            group_similar_embeddings(
                embeddings(spark, isolated_rows + connected_rows), 0.93
            )
        )
    ) == to_multiset(expected)


def test_empty_input_returns_no_groups(spark):
    assert group_similar_embeddings(embeddings(spark, []), 0.93).collect() == []


def test_sample_matches_reference_sql(spark, sample_dir):
    result_df = queries.near_duplicate_embeddings(spark, sample_dir)
    assert_matches_sql(result_df, sample_dir, queries.EMBEDDING_GROUPS_SQL)
