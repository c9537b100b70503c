"""Test HNSW graphs and sharded nearest-neighbour search against brute force."""

import numpy as np

from rosterlake.llm import queries
from rosterlake.llm.hnsw import NO_NODE, Graph, GraphSettings
from rosterlake.llm.neighbours import build_index, search_index
from tests.llm.corpus import INVALID_VECTORS, embeddings, run_sql
from tests.support import to_multiset, collect_rows


def make_clustered_vectors(count, dims):
    """Generate vectors with varying norms, clustered around a few centroids."""
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(12, dims))[rng.integers(12, size=count)]
    scaled = (centroids + rng.normal(size=(count, dims))) * rng.uniform(
        0.5, 2, (count, 1)
    )
    return scaled.astype(np.float32)


def test_graph_reloaded_from_flat_array_meets_recall_target():
    query_vectors, indexed_vectors = np.split(make_clustered_vectors(3_100, 32), [100])
    settings = GraphSettings()
    neighbours = Graph.build(indexed_vectors, settings).neighbours
    assert (
        neighbours.ndim == 1
        and NO_NODE <= neighbours.min()
        and neighbours.max() < len(indexed_vectors)
    )
    actual = Graph(indexed_vectors, settings.degree, neighbours).search(
        query_vectors, beam=64
    )
    expected = np.argsort(-query_vectors @ indexed_vectors.T)[:, :10]
    assert (
        np.mean(
            [np.isin(top_k, candidates) for top_k, candidates in zip(expected, actual)]
        )
        >= 0.95
    )


def test_wide_beam_ranks_all_nodes_regardless_of_dot_product_sign():
    indexed_vectors = np.random.default_rng(1).permutation(np.arange(-40.0, 41.0))[
        :, None
    ]
    actual = Graph.build(indexed_vectors, GraphSettings()).search(
        np.array([[1.0], [-2.0]]), beam=90
    )
    ascending = np.argsort(indexed_vectors[:, 0]).tolist()
    assert actual.tolist() == [
        ascending[::-1] + [NO_NODE] * 9,
        ascending + [NO_NODE] * 9,
    ]


def test_sharded_search_meets_recall_target_with_exact_scores(spark):
    vectors = make_clustered_vectors(3_000, 16)
    embeddings_df = embeddings(spark, enumerate(vectors.tolist()))
    index_df = build_index(embeddings_df, GraphSettings(shard_size=800))
    assert index_df.count() == 4
    results = search_index(
        index_df, embeddings_df.filter("vec_id % 100 = 0"), count=10
    ).collect()
    dot_products = vectors.astype(float) @ vectors.astype(float).T
    np.fill_diagonal(dot_products, -np.inf)
    assert len(results) == 300
    assert all(
        np.isclose(row.score, dot_products[row.query_id, row.vec_id], 1e-12)
        for row in results
    )
    hits = [
        row.vec_id in np.argsort(-dot_products[row.query_id])[:10] for row in results
    ]
    assert np.mean(hits) >= 0.95


def test_results_merged_across_shard_and_query_batches_match_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr("rosterlake.llm.neighbours._QUERIES_PER_BLOCK", 25)
    monkeypatch.setattr("rosterlake.llm.neighbours._QUERIES_PER_STEP", 10)
    # Small integers produce many ties, and a beam wider than a shard makes the search exhaustive.
    vectors = np.random.default_rng(3).integers(1, 5, size=(1_200, 4)).astype(float)
    embeddings_df = embeddings(spark, enumerate(vectors.tolist()))
    index_df = build_index(embeddings_df, GraphSettings(shard_size=30))
    result_df = search_index(index_df, embeddings_df.filter("vec_id % 20 = 0"), count=7)
    dot_products = vectors @ vectors.T
    np.fill_diagonal(dot_products, -np.inf)
    expected = [
        (query_id, rank, vec_id, dot_products[query_id, vec_id].item())
        for query_id in range(0, 1_200, 20)
        for rank, vec_id in enumerate(
            np.argsort(-dot_products[query_id], kind="stable")[:7].tolist(), 1
        )
    ]
    assert sorted(collect_rows(result_df)) == expected


def test_breaks_ties_by_smallest_id_and_ignores_invalid_rows(spark):
    duplicates = [(vec_id, [1.0, 0.0]) for vec_id in range(10, 400)]
    edge_cases = [
        (500, [2.0, 0.0]),
        (500, [2.0, 0.0]),
        (None, [9.0, 9.0]),
        (600, [1.0]),
        (601, [-3.0]),
    ]
    embeddings_df = embeddings(
        spark, [*enumerate(INVALID_VECTORS), *duplicates, *edge_cases]
    )
    result_df = search_index(
        build_index(embeddings_df),
        embeddings_df.filter("vec_id <= 10 OR vec_id = 600"),
        count=3,
    )
    expected = [
        (10, 1, 500, 2.0),
        (10, 2, 11, 1.0),
        (10, 3, 12, 1.0),
        (600, 1, 601, -3.0),
    ]
    assert sorted(collect_rows(result_df)) == expected


def test_empty_index_returns_no_neighbours(spark):
    index_df = build_index(embeddings(spark, []))
    assert (
        search_index(index_df, embeddings(spark, [(1, [1.0])]), count=5).collect() == []
    )


def test_sample_meets_recall_target(spark, sample_dir):
    actual = collect_rows(
        queries.nearest_neighbours(spark, sample_dir), "query_id", "vec_id", "score"
    )
    _, expected = run_sql(sample_dir, queries.EXACT_NEIGHBOURS_SQL)
    assert len(actual) == len(expected) > 0
    assert (to_multiset(actual) & to_multiset(expected)).total() >= 0.95 * len(expected)
