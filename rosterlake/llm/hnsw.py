"""Hierarchical navigable small world (HNSW) index for maximum inner product search on one shard.

Based on Malkov and Yashunin, "Efficient and robust approximate nearest neighbor search using
Hierarchical Navigable Small World graphs". Nodes arrive in random order, so each layer can simply
be a prefix of the one below, and all layers fit in one flat array of neighbour ids. Inserts and
queries are batched so that graph traversal can be vectorized.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from rosterlake.llm.ragged import ranges, run_start_mask
from rosterlake.llm.vectors import rescale_vectors, rowwise_dot

NO_NODE = -1

_INSERT_BATCH_SIZE = 256
_EXPANDED_PER_STEP = 4
_COMPONENTS_PER_STEP = 2**16
# Flag bit in a packed beam key that stays set until the node has been expanded.
_UNEXPANDED_FLAG = 1


@dataclass(frozen=True)
class GraphSettings:
    """HNSW build and search parameters.

    A node has ``degree`` neighbours in upper layers and twice as many in the base layer. The beam
    widths set how many candidates a search keeps; larger values increase recall and cost. A shard
    holds about ``shard_size`` vectors, which determines memory use per task.
    """

    degree: int = 16
    build_beam: int = 80
    search_beam: int = 192
    shard_size: int = 8192

    def __post_init__(self):
        if (
            self.degree < 2
            or min(self.build_beam, self.search_beam, self.shard_size) < 1
        ):
            raise ValueError(
                "degree must be at least 2, and the other settings positive"
            )


class Graph:
    """HNSW graph. ``neighbours`` stores all layers, base layer first, padded with ``NO_NODE``."""

    def __init__(
        self, vectors: np.ndarray, degree: int, neighbours: np.ndarray | None = None
    ):
        self._vectors = rescale_vectors(vectors, axis=None).astype(np.float32)
        shapes = [(len(vectors), 2 * degree)]
        while shapes[-1][0] >= degree:
            shapes.append((shapes[-1][0] // degree, degree))
        layer_ends = np.cumsum([num_nodes * width for num_nodes, width in shapes])
        self.neighbours = (
            np.full(layer_ends[-1], NO_NODE, np.int32)
            if neighbours is None
            else neighbours
        )
        self._layers = list(
            map(np.reshape, np.split(self.neighbours, layer_ends[:-1]), shapes)
        )

    @classmethod
    def build(cls, vectors: np.ndarray, settings: GraphSettings) -> "Graph":
        """Build a graph from distinct, randomly ordered vectors. The first is the entry point."""
        graph = cls(vectors, settings.degree)
        inserted = 1
        for level in reversed(range(len(graph._layers))):
            while inserted < len(graph._layers[level]):
                end = min(
                    inserted + min(inserted, _INSERT_BATCH_SIZE),
                    len(graph._layers[level]),
                )
                graph._insert(np.arange(inserted, end), level, settings.build_beam)
                inserted = end
        # Form a ring using each node's lowest-ranked neighbour slot so all nodes stay reachable.
        successors = np.roll(np.arange(len(vectors)), -1)
        missing_edge = (graph._layers[0] != successors[:, None]).all(axis=1)
        graph._layers[0][missing_edge, -1] = successors[missing_edge]
        return graph

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return the top ``beam`` nodes found per query, best first and padded with ``NO_NODE``."""
        results = []
        for batch in np.array_split(
            rescale_vectors(queries).astype(np.float32),
            -(-len(queries) // _INSERT_BATCH_SIZE),
        ):
            nearest = np.zeros((len(batch), 1), np.int32)
            for level in reversed(range(len(self._layers))):
                nearest, _ = self._walk(batch, nearest, level, 1 if level else beam)
            results.append(nearest)
        return np.concatenate(results)

    def _insert(self, nodes: np.ndarray, top_level: int, beam: int) -> None:
        batch_vectors = self._vectors[nodes]
        # Nodes in the same batch are not in the graph yet, so score them against each other here.
        peers = np.where(np.eye(len(nodes), dtype=bool), NO_NODE, nodes)
        peer_scores = np.where(
            peers == NO_NODE, -np.inf, batch_vectors @ batch_vectors.T
        )
        nearest = np.zeros((len(nodes), 1), np.int32)
        for level in reversed(range(len(self._layers))):
            nearest, scores = self._walk(
                batch_vectors, nearest, level, beam if level <= top_level else 1
            )
            if level <= top_level:
                layer = self._layers[level]
                scores = np.hstack([scores, peer_scores])
                candidates = _take(
                    np.hstack([nearest, peers]), _top_k_indices(scores, beam)
                )
                layer[nodes] = self._choose(nodes, candidates, layer.shape[1])
                self._link_back(layer, nodes)

    def _link_back(self, layer: np.ndarray, nodes: np.ndarray) -> None:
        """Add and prune reverse edges, prioritizing new nodes that rank the neighbour highest."""
        width = layer.shape[1]
        ranks, rows = np.nonzero(layer[nodes].T != NO_NODE)
        order = np.argsort(layer[nodes[rows], ranks], kind="stable")
        sources = nodes[rows[order]]
        targets, counts = np.unique(layer[sources, ranks[order]], return_counts=True)
        incoming = np.full((len(targets), counts.max()), NO_NODE, np.int32)
        incoming[
            np.repeat(np.arange(len(targets)), counts), ranges(0 * counts, counts)
        ] = sources
        for batch in np.array_split(
            np.argsort(counts), -(-len(targets) // _INSERT_BATCH_SIZE)
        ):
            current = layer[targets[batch]]
            candidates = incoming[batch, : min(counts[batch].max(), width)]
            candidates[(candidates[:, :, None] == current[:, None, :]).any(axis=2)] = (
                NO_NODE
            )
            layer[targets[batch]] = self._choose(
                targets[batch], np.hstack([current, candidates]), width
            )

    def _choose(
        self, nodes: np.ndarray, candidates: np.ndarray, width: int
    ) -> np.ndarray:
        """Select neighbours using the HNSW diversity heuristic.

        Prefer candidates that are closer to the node than to any neighbour already selected, then
        fill the remaining slots with the nearest pruned candidates.
        """
        chunks = _steps(len(nodes), candidates.shape[1] * self._vectors.shape[1])
        comparisons = (
            self._compare(nodes[chunk], candidates[chunk]) for chunk in chunks
        )
        candidates, dominates = map(np.concatenate, zip(*comparisons))
        # Put nodes on the last axis so each loop iteration reads contiguous memory.
        dominates = dominates.transpose(1, 2, 0).copy()
        pruned = (candidates == NO_NODE).T.copy()
        for rank in range(len(dominates) - 1):
            pruned[rank + 1 :] |= dominates[rank, rank + 1 :] & ~pruned[rank]
        selected = _take(
            candidates, np.argsort(pruned.T, axis=1, kind="stable")[:, :width]
        )
        return np.pad(
            selected, ((0, 0), (0, width - selected.shape[1])), constant_values=NO_NODE
        )

    def _compare(
        self, nodes: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidates sorted nearest first, and a pairwise dominance mask.

        Entry ``[n, i, j]`` is true if candidate ``j`` is closer to candidate ``i`` than to node ``n``.
        """
        scores = (
            self._vectors.take(candidates, axis=0) @ self._vectors[nodes, :, None]
        )[:, :, 0]
        keys = np.where(
            candidates == NO_NODE, _EMPTY_KEY, _pack_keys(candidates, scores)
        )
        candidates, scores = _unpack_keys(np.sort(keys, axis=1))
        vectors = self._vectors.take(candidates, axis=0)
        return (
            candidates,
            vectors @ vectors.transpose(0, 2, 1).copy() > scores[:, None, :],
        )

    def _walk(
        self, queries: np.ndarray, entry_points: np.ndarray, level: int, beam: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run best-first search on one layer until every node in each query's beam is expanded."""
        layer = self._layers[level]
        # Each query has one mask cell per node, preceded by a sentinel marking NO_NODE as visited.
        offsets = 1 + (len(layer) + 1) * np.arange(len(queries))
        unvisited = np.ones((len(layer) + 1) * len(queries), bool)
        unvisited[offsets + NO_NODE] = False
        beams = np.full((len(queries), beam), _EMPTY_KEY)

        frontier = (entry_points + offsets[:, None]).ravel()
        while len(frontier):
            frontier = np.sort(frontier.compress(unvisited.take(frontier)))
            frontier = frontier.compress(run_start_mask(frontier))
            unvisited[frontier] = False
            query_ids = frontier // (len(layer) + 1)
            nodes = frontier - offsets[query_ids]
            _merge_into_beams(
                beams,
                query_ids,
                _pack_keys(nodes, self._scores(queries, query_ids, nodes))
                | _UNEXPANDED_FLAG,
            )

            query_ids, slots = _select_unexpanded(beams)
            beams[query_ids, slots] ^= _UNEXPANDED_FLAG
            frontier = (
                layer[_unpack_keys(beams[query_ids, slots])[0]]
                + offsets[query_ids, None]
            ).ravel()
        return _unpack_keys(beams)

    def _scores(
        self, queries: np.ndarray, query_ids: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Compute the inner product for each (query, node) pair."""
        scores = np.empty(len(nodes), np.float32)
        for chunk in _steps(len(nodes), queries.shape[1]):
            query_vectors = queries.take(query_ids[chunk], axis=0)
            scores[chunk] = rowwise_dot(
                query_vectors, self._vectors.take(nodes[chunk], axis=0)
            )
        return scores


def _pack_keys(nodes: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Pack score, node id and a spare flag bit into ``int64`` keys that sort best first."""
    return (
        _flip_sortable_bits(~scores.view(np.int32)).astype(np.int64) << 32
        | (nodes - NO_NODE) << 1
    )


def _unpack_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the node ids and scores from keys built by :func:`_pack_keys`."""
    scores = (~_flip_sortable_bits((keys >> 32).astype(np.int32))).view(np.float32)
    return (keys.astype(np.int32) >> 1) + NO_NODE, scores


def _flip_sortable_bits(bits: np.ndarray) -> np.ndarray:
    """Map inverted float bits to integers that sort by descending float value. Self-inverse."""
    return bits ^ (~bits >> 31 & 0x7FFF_FFFF)


_EMPTY_KEY = _pack_keys(np.array([NO_NODE]), np.array([-np.inf], np.float32))[0]


def _merge_into_beams(
    beams: np.ndarray, query_ids: np.ndarray, keys: np.ndarray
) -> None:
    """Merge keys into each query's sorted beam in place. ``query_ids`` must be sorted ascending."""
    improves_beam = keys < beams[:, -1].take(query_ids)
    counts = np.bincount(query_ids.compress(improves_beam))
    rows = np.flatnonzero(counts)
    new_keys = np.full((len(rows), counts.max(initial=0)), _EMPTY_KEY)
    new_keys[np.arange(new_keys.shape[1]) < counts[rows, None]] = keys.compress(
        improves_beam
    )
    beams[rows] = np.sort(np.hstack([beams[rows], new_keys]), axis=1)[
        :, : beams.shape[1]
    ]


def _select_unexpanded(beams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows and slots of the top ``_EXPANDED_PER_STEP`` unexpanded nodes per beam."""
    flat_indices = np.flatnonzero((beams & _UNEXPANDED_FLAG).astype(bool))
    rows = flat_indices // beams.shape[1]
    is_selected = np.ones(len(rows), bool)
    is_selected[_EXPANDED_PER_STEP:] = (
        rows[_EXPANDED_PER_STEP:] != rows[:-_EXPANDED_PER_STEP]
    )
    return np.divmod(flat_indices[is_selected], beams.shape[1])


def _steps(num_rows: int, components_per_row: int) -> Iterator[slice]:
    """Split rows into slices small enough to fit in the CPU cache."""
    chunk_size = max(1, _COMPONENTS_PER_STEP // components_per_row)
    return (
        slice(start, start + chunk_size) for start in range(0, num_rows, chunk_size)
    )


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    k = min(k, scores.shape[1])
    return np.argpartition(-scores, k - 1, axis=1)[:, :k]


def _take(rows: np.ndarray, indices: np.ndarray) -> np.ndarray:
    return np.take_along_axis(rows, indices, axis=1)
