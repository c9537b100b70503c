"""Connected components by iterative graph contraction.

In each iteration, every task contracts the edges in its partition, mapping each node to a root.
When tasks assign different roots to a node, those roots are linked, and the links form the much
smaller edge set of the next iteration. Roots are chosen by hash, which shrinks even a long chain
by a constant factor per iteration. The result does not depend on how edges are partitioned, so a
hub's edges may be split across tasks.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    xxhash64,
)

from rosterlake import storage
from rosterlake.schemas import schema_of
from rosterlake.session import register_module_by_value

register_module_by_value(__name__)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each endpoint of ``(hub, node)`` edges, one root per component."""
    node_type = edges.schema["node"].dataType
    root_mappings = []
    for iteration in count():
        # Reuse each hash for two iterations so every node sees all of its neighbours' priorities.
        priorities = [
            xxhash64(lit(iteration // 2), endpoint) for endpoint in ("hub", "node")
        ]
        rebalanced = (
            edges.distinct().hint("rebalance", "hub").select("hub", "node", *priorities)
        )
        roots = rebalanced.mapInArrow(
            _contract_edges, schema_of(node=node_type, root=node_type)
        )
        # A node gets at most one root from each task.
        roots = roots.groupBy("node").agg(collect_set("root").alias("roots"))
        roots = storage.materialize(roots, "components").withColumn(
            "root", array_min("roots")
        )
        root_mappings.append(roots.select("node", "root"))
        edges = roots.select(col("root").alias("hub"), explode("roots").alias("node"))
        edges = edges.filter(col("hub") != col("node"))
        if edges.isEmpty():
            break
    components = root_mappings.pop()
    for mapping_df in reversed(root_mappings):
        joined_df = mapping_df.join(
            components.toDF("root", "later_root"), "root", "left"
        )
        components = joined_df.select(
            "node", coalesce("later_root", "root").alias("root")
        )
    return components


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node in a partition to the node with the lowest priority in its local component."""
    batches = list(batches)
    if not batches:
        return
    hubs, nodes, *endpoint_priorities = pa.Table.from_batches(batches).columns
    endpoints = pa.concat_arrays(hubs.chunks + nodes.chunks).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    priority = np.empty(len(endpoints.dictionary), dtype=np.int64)
    priority[codes] = np.concatenate(
        [column.to_numpy() for column in endpoint_priorities]
    )
    priority_order = np.argsort(priority)
    left, right = np.split(np.argsort(priority_order)[codes], 2)
    node_ids = endpoints.dictionary.take(priority_order)
    roots = find_component_roots(left, right, len(node_ids))
    yield pa.record_batch({"node": node_ids, "root": node_ids.take(roots)})


def find_component_roots(
    left: np.ndarray, right: np.ndarray, node_count: int
) -> np.ndarray:
    """Return the smallest node in the component of each node from 0 to ``node_count - 1``."""
    parent = np.arange(node_count)
    while (left != right).any():
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        left, right = parent[left], parent[right]
    return parent
