"""A hierarchical navigable small-world (HNSW) graph (Malkov and Yashunin, 2018) with batched insertion and search.

Nodes are assumed to be in random order, so the first 1/DEGREE of each layer can serve as the layer above. Each layer
is an adjacency array with one row of neighbours per node, padded with -1.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

DEGREE = 16
QUERY_BATCH_SIZE = 256
_BUILD_BEAM_WIDTH = 40
_PAIRS_AT_ONCE = 4_096


@dataclass
class SmallWorld:
    """An HNSW index over float64 unit ``vectors``, with ``layers`` ordered from top to bottom."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @staticmethod
    def layer_sizes(num_nodes: int) -> list[int]:
        """Return the number of nodes in each layer, from top to bottom."""
        return (
            [num_nodes]
            if num_nodes == 1
            else [*SmallWorld.layer_sizes(-(-num_nodes // DEGREE)), num_nodes]
        )

    @classmethod
    def build(cls, vectors: np.ndarray) -> "SmallWorld":
        """Build each layer from the one above by inserting small batches, each searching the graph built so far."""
        graph = cls(vectors, [np.full((1, 2 * DEGREE), -1, np.int32)])
        for size in cls.layer_sizes(len(vectors))[1:]:
            num_inserted = len(graph.layers[-1])
            graph.layers.append(
                np.pad(
                    graph.layers[-1],
                    ((0, size - num_inserted), (0, 0)),
                    constant_values=-1,
                )
            )
            while num_inserted < size:
                batch = np.arange(
                    num_inserted,
                    min(
                        size,
                        num_inserted + min(QUERY_BATCH_SIZE, 1 + num_inserted // 4),
                    ),
                )
                graph._insert(batch)
                num_inserted += len(batch)
        return graph

    def within(
        self, queries: np.ndarray, threshold: float, beam_width: int
    ) -> np.ndarray:
        """Return a query-by-node mask of the matches found with float64 cosine similarity of at least ``threshold``.

        The search expands from the beam's best nodes through all neighbours near or above the threshold, so the beam
        width doesn't limit the number of matches. A beam at least as wide as the graph uses brute-force search.
        """
        num_nodes = len(self.vectors)
        if beam_width >= num_nodes:
            return queries @ self.vectors.T >= threshold
        matched, visited = np.zeros((2, len(queries) * num_nodes), bool)
        nodes, similarities = self._descend(queries.astype(np.float32), beam_width)
        relaxed_threshold = threshold - max(1 - threshold, 1e-3)
        pending = [
            (np.arange(len(queries))[:, None] * num_nodes + nodes)[
                similarities >= relaxed_threshold
            ]
        ]
        visited[pending[0]] = True
        while pending:
            pairs, remaining = np.split(pending.pop(), [_PAIRS_AT_ONCE])
            cosines = np.einsum(
                "ij,ij->i", queries[pairs // num_nodes], self.vectors[pairs % num_nodes]
            )
            matched[pairs[cosines >= threshold]] = True
            adjacent = self._adjacent_pairs(pairs[cosines >= relaxed_threshold])
            new_pairs = np.unique(adjacent[~visited[adjacent]])
            visited[new_pairs] = True
            pending += filter(len, (remaining, new_pairs))
        return matched.reshape(len(queries), num_nodes)

    @cached_property
    def _rough(self) -> np.ndarray:
        """The vectors as float32, which is precise enough for graph traversal."""
        return self.vectors.astype(np.float32)

    @cached_property
    def _both_ways(self) -> tuple[np.ndarray, np.ndarray]:
        """The bottom layer as an undirected graph in CSR format: (row offsets, neighbour indices)."""
        num_nodes = len(self.vectors)
        sources, slots = np.nonzero(self.layers[-1] >= 0)
        targets = self.layers[-1][sources, slots].astype(np.int64)
        edges = np.unique(
            np.concatenate(
                [sources * num_nodes + targets, targets * num_nodes + sources]
            )
        )
        return (
            np.searchsorted(edges, np.arange(num_nodes + 1) * num_nodes),
            edges % num_nodes,
        )

    def _adjacent_pairs(self, pairs: np.ndarray) -> np.ndarray:
        """Expand (query, node) pairs to (query, neighbour) pairs. Both are encoded as query * num_nodes + node."""
        offsets, neighbours = self._both_ways
        nodes = pairs % len(self.vectors)
        degrees = offsets[nodes + 1] - offsets[nodes]
        indices = np.arange(degrees.sum()) + np.repeat(
            offsets[nodes + 1] - np.cumsum(degrees), degrees
        )
        return np.repeat(pairs - nodes, degrees) + neighbours[indices]

    def _similarities(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        products = np.matmul(self._rough.take(nodes, axis=0), queries[:, :, None])[
            :, :, 0
        ]
        return np.where(nodes >= 0, products, np.float32(-np.inf))

    def _descend(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run greedy search on the upper layers and beam search on the bottom layer. Return (nodes, similarities)."""
        entries = np.zeros((len(queries), 1), np.int32)
        for layer in self.layers[1:-1]:
            entries, _ = self._search(layer, queries, entries, 1)
        return self._search(self.layers[-1], queries, entries, beam_width)

    def _search(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entries: np.ndarray,
        beam_width: int,
    ) -> tuple:
        nodes = np.pad(entries, ((0, 0), (0, beam_width - 1)), constant_values=-1)
        scores = np.pad(
            self._similarities(queries, entries),
            ((0, 0), (0, beam_width - 1)),
            constant_values=-np.inf,
        )
        unexplored = nodes >= 0
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        np.put_along_axis(visited, entries, True, axis=1)
        while len(active := np.flatnonzero(unexplored.any(axis=1))):
            best = np.where(unexplored[active], scores[active], -np.inf).argmax(axis=1)
            unexplored[active, best] = False
            neighbours = layer[nodes[active, best]]
            neighbours[visited[active[:, None], neighbours]] = -1
            visited[active[:, None], neighbours] = True
            neighbour_scores = self._similarities(queries[active], neighbours)
            order = np.argpartition(
                -np.hstack([scores[active], neighbour_scores]), beam_width - 1, axis=1
            )
            top_indices = (
                order[:, :beam_width] + order.shape[1] * np.arange(len(active))[:, None]
            )
            for current, incoming in (
                (nodes, neighbours),
                (scores, neighbour_scores),
                (unexplored, neighbours >= 0),
            ):
                current[active] = np.hstack([current[active], incoming]).take(
                    top_indices
                )
        return nodes, scores

    def _insert(self, new_nodes: np.ndarray) -> None:
        layer = self.layers[-1]
        candidates, _ = self._descend(self._rough[new_nodes], _BUILD_BEAM_WIDTH)
        neighbours = layer[new_nodes, :DEGREE] = self._diverse(
            new_nodes, candidates, DEGREE
        )

        ranks, rows = np.nonzero(neighbours.T >= 0)
        order = np.argsort(neighbours[rows, ranks], kind="stable")
        targets, starts, target_idx = np.unique(
            neighbours[rows, ranks][order], return_index=True, return_inverse=True
        )
        slots = np.arange(len(order)) - starts[target_idx]
        reverse_edges = np.full((len(targets), DEGREE), -1, np.int32)
        fits = slots < DEGREE
        reverse_edges[target_idx[fits], slots[fits]] = new_nodes[rows[order]][fits]
        merged = -np.sort(-np.hstack([layer[targets], reverse_edges]), axis=1)
        layer[targets] = merged[:, : 2 * DEGREE]
        if (needs_pruning := merged[:, 2 * DEGREE] >= 0).any():
            layer[targets[needs_pruning]] = self._diverse(
                targets[needs_pruning], merged[needs_pruning], 2 * DEGREE
            )

    def _diverse(self, nodes: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
        """Select the ``k`` nearest candidates, ranking last any closer to a selected neighbour than to the node."""
        if len(nodes) > QUERY_BATCH_SIZE:
            halves = zip(np.array_split(nodes, 2), np.array_split(candidates, 2))
            return np.vstack([self._diverse(*half, k) for half in halves])
        scores = self._similarities(self._rough[nodes], candidates)
        order = np.argsort(-scores, axis=1, kind="stable")
        candidates = np.take_along_axis(candidates, order, 1)
        scores = np.take_along_axis(scores, order, 1)
        candidate_vectors = self._rough.take(candidates, axis=0)
        dominates = (
            np.matmul(candidate_vectors, candidate_vectors.transpose(0, 2, 1))
            > scores[:, None, :]
        )
        pruned = candidates < 0
        for rank in range(candidates.shape[1] - 1):
            pruned[:, rank + 1 :] |= (
                dominates[:, rank, rank + 1 :] & ~pruned[:, rank, None]
            )
        return np.take_along_axis(
            candidates, np.argsort(pruned, axis=1, kind="stable")[:, :k], 1
        )
