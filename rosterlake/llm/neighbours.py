"""Approximate nearest neighbour search by inner product, with one HNSW graph per shard.

Vectors are hash-partitioned by id into shards of bounded size, so clusters and duplicates cannot
cause skew. Shards are kept small so that graphs build quickly. At search time shards are grouped
into bundles, and each (query block, bundle) pair is processed in a task that merges the per-shard
results. Results are merged across bundles with a top-k limit that Spark also applies before the
shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    greatest,
    least,
    length,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
)

from rosterlake.llm import vectors
from rosterlake.llm.frames import group_by_partition, stage
from rosterlake.llm.hnsw import NO_NODE, Graph, GraphSettings
from rosterlake.llm.ragged import Ragged, ranges

_INDEX_SCHEMA = (
    "dims int, shard int, degree int, "
    "ids binary, id_bounds binary, vectors binary, neighbours binary"
)
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
# The index is shuffled once for each block, and the queries once for each bundle.
_QUERIES_PER_BLOCK = 32_768
_BUNDLE_BYTES = 32 * 2**20
_QUERIES_PER_STEP = 2048


def build_index(df: DataFrame, settings: GraphSettings = GraphSettings()) -> DataFrame:
    """Index ``vec_id`` and ``embedding`` as one Parquet-compatible row of flat arrays per shard.

    Rows are dropped if the id is null, or if the vector is null, zero or has a null or non-finite
    component. Duplicate ids keep the lexicographically greatest vector. Other columns are ignored,
    and empty input produces an empty index.
    """
    valid_df = _select_valid_vectors(df)
    shard_counts = stage(
        vectors.compute_block_counts(valid_df, ["dims"], settings.shard_size, "shards"),
        "shards",
    )
    max_shards = shard_counts.agg(F.max("shards")).first()[0] or 1
    sharded_df = _deduplicate_by_id(valid_df).join(shard_counts, "dims")
    sharded_df = sharded_df.withColumn(
        "shard", pmod(xxhash64("vec_id"), "shards").cast("int")
    )
    index = group_by_partition(sharded_df, "shard", max_shards, "dims").applyInArrow(
        lambda shard: _build_shard(shard, settings), _INDEX_SCHEMA
    )
    return stage(index, "vector-index")


def search_index(
    index: DataFrame,
    queries: DataFrame,
    count: int,
    beam_width: int = GraphSettings.search_beam,
) -> DataFrame:
    """Return up to ``count`` approximate nearest neighbours for each query.

    ``queries`` has the same schema as the input to :func:`build_index`. Candidates are all vectors
    of the same dimension, excluding the query's own id. The output columns are ``query_id``,
    ``rank``, ``vec_id`` and ``score``. The score is the exact inner product in double precision;
    ties are broken by ascending id.
    """
    if count < 1:
        raise ValueError("count must be positive")
    queries = _select_valid_vectors(queries)
    block_counts = vectors.compute_block_counts(
        queries, ["dims"], _QUERIES_PER_BLOCK, "blocks"
    )
    grid = stage(
        block_counts.join(_compute_bundle_counts(index), "dims"), "search-grid"
    )
    replicated_queries = (
        _deduplicate_by_id(queries)
        .join(grid, "dims")
        .select(
            col("dims").alias("query_dims"),
            vectors.explode_range("bundles").alias("query_bundle"),
            pmod(xxhash64("vec_id"), "blocks").alias("query_block"),
            "vec_id",
            "embedding",
        )
    )
    replicated_index = index.join(grid, "dims").withColumn(
        "block", vectors.explode_range("blocks")
    )
    replicated_index = replicated_index.withColumn(
        "bundle", col("shard") % col("bundles")
    )
    candidates = (
        replicated_queries.groupBy(replicated_queries.columns[:3])
        .cogroup(replicated_index.groupBy("dims", "bundle", "block"))
        .applyInArrow(
            lambda query_block, bundle: _search_bundle(
                query_block, bundle, count, beam_width
            ),
            "query_id long, vec_id long, score double",
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked_df = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked_df.filter(col("rank") <= count)


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.filter(col("vec_id").isNotNull() & vectors.is_valid_vector("embedding"))
    return df.select(
        col("vec_id").cast("long"), "embedding", size("embedding").alias("dims")
    )


def _deduplicate_by_id(valid_df: DataFrame) -> DataFrame:
    """Keep the greatest vector per id. This needs a shuffle, so blocks are counted beforehand."""
    deduplicated_df = valid_df.groupBy("vec_id").agg(
        F.max("embedding").alias("embedding")
    )
    return deduplicated_df.withColumn("dims", size("embedding"))


def _compute_bundle_counts(index: DataFrame) -> DataFrame:
    """Compute the bundle count per ``dims`` needed to bound bundle size and use every core."""
    num_cores = lit(index.sparkSession.sparkContext.defaultParallelism)
    min_bundles = ceil(F.sum(length("vectors") + length("neighbours")) / _BUNDLE_BYTES)
    num_bundles = least(greatest(min_bundles, num_cores), F.count("*"))
    return index.groupBy("dims").agg(num_bundles.alias("bundles"))


def _build_shard(shard: pa.Table, settings: GraphSettings) -> pa.Table:
    """Build a shard's index row. Duplicate vectors share a node, with ids in ascending order."""
    matrix = vectors.as_matrix(shard["embedding"])
    unique_vectors, node_indices = np.unique(matrix, axis=0, return_inverse=True)
    permutation = np.random.default_rng(0).permutation(len(unique_vectors))
    unique_vectors = unique_vectors[permutation]
    node_indices = np.argsort(permutation)[node_indices]
    ids = shard["vec_id"].to_numpy()
    order = np.lexsort((ids, node_indices))
    ids_by_node = Ragged.from_owners(
        ids[order], node_indices[order], len(unique_vectors)
    )
    arrays = {
        "ids": ids_by_node.values,
        "id_bounds": ids_by_node.bounds,
        "vectors": unique_vectors.astype(np.result_type(unique_vectors, np.float32)),
        "neighbours": Graph.build(unique_vectors, settings).neighbours,
    }
    return pa.table(
        {
            "dims": shard["dims"][:1],
            "shard": shard["shard"][:1],
            "degree": pa.array([settings.degree], pa.int32()),
            **{name: [array.tobytes()] for name, array in arrays.items()},
        }
    )


def _search_bundle(
    query_block: pa.Table, bundle: pa.Table, count: int, beam_width: int
) -> pa.Table:
    shards = bundle.to_pylist()
    results = [_RESULT_SCHEMA.empty_table()]
    for start in range(0, len(query_block), _QUERIES_PER_STEP):
        query_batch = query_block.slice(start, _QUERIES_PER_STEP)
        top_k = _RESULT_SCHEMA.empty_table()
        for shard in shards:
            top_k = _merge_top_k(
                top_k, _search_shard(query_batch, shard, count, beam_width), count
            )
        results.append(top_k)
    return pa.concat_tables(results)


def _merge_top_k(results: pa.Table, new_results: pa.Table, count: int) -> pa.Table:
    """Merge two result tables, keeping the ``count`` nearest neighbours per query."""
    sort_keys = [
        ("query_id", "ascending"),
        ("score", "descending"),
        ("vec_id", "ascending"),
    ]
    results = pa.concat_tables([results, new_results]).sort_by(sort_keys)
    query_ids = results["query_id"].to_numpy()
    return results.filter(
        np.arange(len(results)) - np.searchsorted(query_ids, query_ids) < count
    )


def _search_shard(
    query_batch: pa.Table, shard: dict, count: int, beam_width: int
) -> pa.Table:
    ids_by_node = Ragged(
        *(np.frombuffer(shard[name], np.int64) for name in ("ids", "id_bounds"))
    )
    shape = len(ids_by_node.lengths), shard["dims"]
    itemsize = len(shard["vectors"]) // (shape[0] * shape[1])
    node_vectors = np.frombuffer(shard["vectors"], f"f{itemsize}").reshape(shape)
    graph = Graph(
        node_vectors, shard["degree"], np.frombuffer(shard["neighbours"], np.int32)
    )

    # Keep count + 1 candidates at every step, because one may be the query itself.
    queries = vectors.as_matrix(query_batch["embedding"])
    query_ids = query_batch["vec_id"].to_numpy()
    nodes = graph.search(queries, max(beam_width, count + 1))
    scores = np.zeros(nodes.shape)
    for query_values, node_values in zip(
        queries.T.astype(np.float64), node_vectors.T.astype(np.float64, order="C")
    ):
        scores += query_values[:, None] * node_values[nodes]
    min_ids = ids_by_node.values[ids_by_node.bounds[:-1]][nodes]
    top_indices = np.lexsort((min_ids, -scores, nodes == NO_NODE))[:, : count + 1]
    query_rows, ranks = np.nonzero(
        np.take_along_axis(nodes, top_indices, axis=1) != NO_NODE
    )
    nodes = nodes[query_rows, top_indices[query_rows, ranks]]
    scores = scores[query_rows, top_indices[query_rows, ranks]]

    id_counts = np.minimum(ids_by_node.lengths[nodes], count + 1)
    columns = (
        np.repeat(query_ids[query_rows], id_counts),
        ids_by_node.values[ranges(ids_by_node.bounds[nodes], id_counts)],
        np.repeat(scores, id_counts),
    )
    return pa.table(
        [column[columns[0] != columns[1]] for column in columns], schema=_RESULT_SCHEMA
    )
