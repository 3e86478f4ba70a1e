"""HNSW index over one shard of unit vectors, with batched insertion and search.

The structure is from Malkov and Yashunin, "Efficient and robust approximate nearest neighbor search
using Hierarchical Navigable Small World graphs" (2016).
"""

from dataclasses import dataclass

import numpy as np

from eventlens.llm.arrays import offsets_to_group_ids, concat_ranges, run_offsets

NO_NODE = -1

_INSERT_BATCH_SIZE = 256


@dataclass(frozen=True)
class Graph:
    """An HNSW graph, where `layers[level][node]` is a node's adjacency list.

    Upper layers contain only the lowest-numbered nodes.
    """

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> "Graph":
        """Index `vectors`, which must be in random order as the first ones form the upper layers."""
        layer_sizes = [len(vectors)]
        while layer_sizes[-1] > degree:
            layer_sizes.append(layer_sizes[-1] // degree)
        max_degrees = [2 * degree] + [degree] * (len(layer_sizes) - 1)
        graph = cls(
            vectors,
            [
                np.full(shape, NO_NODE, np.int32)
                for shape in zip(layer_sizes, max_degrees)
            ],
        )
        start = 1
        while start < len(vectors):
            layer_end = min(size for size in layer_sizes if size > start)
            end = min(2 * start, start + _INSERT_BATCH_SIZE, layer_end)
            graph._insert(np.arange(start, end), degree, beam)
            start = end
        return graph

    def search(
        self, queries: np.ndarray, beam: int, entry_points: np.ndarray | None = None
    ) -> np.ndarray:
        """Return `beam` approximate nearest neighbors per query, padded with `NO_NODE`.

        The search descends from the top layer unless `entry_points` provides known nearby nodes.
        """
        nodes = (
            np.zeros((len(queries), 1), np.int64)
            if entry_points is None
            else entry_points[:, None]
        )
        for layer in self.layers[:0:-1] if entry_points is None else ():
            nodes = self._search_layer(queries, nodes, layer, 1 + beam // 16)
        return self._search_layer(queries, nodes, self.layers[0], beam)

    def _insert(self, new_nodes: np.ndarray, degree: int, beam: int) -> None:
        queries = self.vectors[new_nodes]
        # Nodes in the same batch are not yet reachable through the graph, so compare them directly.
        batch_scores = queries @ queries.T
        np.fill_diagonal(batch_scores, -np.inf)
        batch_neighbors = new_nodes[
            np.argsort(-batch_scores, axis=1)[:, : min(degree, len(new_nodes) - 1)]
        ]
        nodes = np.zeros((len(new_nodes), 1), np.int64)
        for layer in self.layers[::-1]:
            in_layer = new_nodes[0] < len(layer)
            nodes = self._search_layer(queries, nodes, layer, beam if in_layer else 1)
            if in_layer:
                neighbors = self._diverse(
                    new_nodes, np.hstack((nodes, batch_neighbors)), degree
                )
                layer[new_nodes, : neighbors.shape[1]] = neighbors
                self._link_back(
                    layer,
                    np.repeat(new_nodes, neighbors.shape[1]),
                    neighbors.ravel(),
                    degree,
                )

    def _search_layer(
        self,
        queries: np.ndarray,
        entry_points: np.ndarray,
        layer: np.ndarray,
        beam: int,
    ) -> np.ndarray:
        """Run beam search, expanding each query's nearest unexpanded node until none remain."""
        active = np.arange(len(queries))
        nodes = np.full((len(queries), beam), NO_NODE)
        nodes[:, : entry_points.shape[1]] = entry_points
        scores = self._scores(queries, nodes)
        unexpanded = nodes != NO_NODE
        # The extra last column is a sentinel slot for NO_NODE.
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[active[:, None], nodes] = visited[:, NO_NODE] = True
        while len(active := active[unexpanded[active].any(axis=1)]):
            nearest = np.where(unexpanded[active], scores[active], -np.inf).argmax(
                axis=1
            )
            unexpanded[active, nearest] = False
            neighbors = layer[nodes[active, nearest]]
            neighbors[visited[active[:, None], neighbors]] = NO_NODE
            visited[active[:, None], neighbors] = True
            all_scores = np.hstack(
                (scores[active], self._scores(queries[active], neighbors))
            )
            top_k = (
                np.arange(len(active))[:, None],
                np.argpartition(-all_scores, beam)[:, :beam],
            )
            scores[active] = all_scores[top_k]
            nodes[active] = np.hstack((nodes[active], neighbors))[top_k]
            unexpanded[active] = np.hstack((unexpanded[active], neighbors != NO_NODE))[
                top_k
            ]
        return nodes

    def _scores(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        cosines = (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
        return np.where(nodes == NO_NODE, -np.inf, cosines)

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, num_neighbors: int
    ) -> np.ndarray:
        """Select `num_neighbors` candidates per node using the HNSW neighbor selection heuristic.

        Candidates closer to the node than to any previously selected neighbor take priority.
        """
        scores = self._scores(self.vectors[nodes], candidates)
        by_score = np.arange(len(nodes))[:, None], np.argsort(-scores, axis=1)
        candidates = candidates[by_score]
        scores = scores[by_score]
        vectors = self.vectors.take(candidates, axis=0)
        dominates = vectors @ vectors.transpose(0, 2, 1) > scores[:, None, :]
        is_pruned = candidates == NO_NODE
        for rank in range(candidates.shape[1] - 1):
            remaining = slice(rank + 1, None)
            is_pruned[:, remaining] |= (
                dominates[:, rank, remaining] & ~is_pruned[:, rank, None]
            )
        selected = np.argsort(is_pruned, axis=1, kind="stable")[:, :num_neighbors]
        return np.take_along_axis(candidates, selected, axis=1)

    def _link_back(
        self, layer: np.ndarray, sources: np.ndarray, targets: np.ndarray, degree: int
    ) -> None:
        """Add reverse edges from `targets` to `sources`.

        Each target's neighbors are reselected from its current neighbors and its nearest sources.
        """
        is_candidate = (targets != NO_NODE) & (layer[targets] != sources[:, None]).all(
            axis=1
        )
        sources = sources[is_candidate]
        targets = targets[is_candidate]
        order = np.lexsort(
            (
                -np.einsum("ij,ij->i", self.vectors[sources], self.vectors[targets]),
                targets,
            )
        )
        sources, targets = sources[order], targets[order]
        offsets = run_offsets(targets)
        ranks = concat_ranges(0, np.diff(offsets))
        in_top_k = ranks < degree
        new_candidates = np.full(
            (len(offsets) - 1, min(degree, ranks.max(initial=0) + 1)), NO_NODE
        )
        new_candidates[offsets_to_group_ids(offsets)[in_top_k], ranks[in_top_k]] = (
            sources[in_top_k]
        )
        for start in range(0, len(new_candidates), _INSERT_BATCH_SIZE):
            batch_slice = slice(start, start + _INSERT_BATCH_SIZE)
            nodes = targets[offsets[:-1][batch_slice]]
            candidates = np.hstack((layer[nodes], new_candidates[batch_slice]))
            layer[nodes] = self._diverse(nodes, candidates, layer.shape[1])
