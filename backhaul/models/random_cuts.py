"""Task-local logic for extremely randomised trees (Geurts, Ernst and Wehenkel, 2006), vectorised across nodes.

All of a node's random draws derive from its own seed, a hash of the global seed, the tree and the path from the root.
A split is therefore identical whether the node's rows are aggregated in one task or across many.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Fixed-point scale for a leaf's positive rate. Integer votes make sums independent of aggregation order.
VOTE_SCALE = 1 << 40


@dataclass(frozen=True)
class ExtraTrees:
    """Extra-trees hyperparameters. Every tree trains on all rows; a split is the best of one random threshold per
    sampled feature. Without ``max_depth``, only purity and ``min_leaf_rows`` stop a branch from growing.
    """

    tree_count: int = 600
    max_depth: int | None = None
    min_leaf_rows: int = 3


class Nodes(NamedTuple):
    """Tree nodes as parallel arrays. Rows whose feature ``place`` exceeds the threshold ``cut`` go right.

    ``left`` is the index of the left child (the right child is ``left + 1``; a leaf points to itself), ``vote`` is the
    weighted positive rate scaled by ``VOTE_SCALE``, and ``gain`` is the split's weighted impurity decrease.
    """

    place: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    vote: np.ndarray
    gain: np.ndarray


class Level(NamedTuple):
    """Nodes that have not been split yet: their seeds (``lots``), depths, and total and positive row ``counts``."""

    lots: np.ndarray
    depths: np.ndarray
    counts: np.ndarray

    def only(self, selection: np.ndarray) -> "Level":
        """Return the selected subset of nodes."""
        return Level(
            self.lots[selection], self.depths[selection], self.counts[:, selection]
        )


def derive_seeds(seeds: np.ndarray, salt) -> np.ndarray:
    """Derive new seeds from ``seeds`` and ``salt`` using SplitMix64."""
    mixed = seeds + np.array(salt, np.uint64, ndmin=1) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ mixed >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ mixed >> np.uint64(31)


def input_matrix(numeric: pa.Array, slots: pa.Array) -> np.ndarray:
    """Build a float32 matrix of each row's numeric features followed by its one-hot indices (``slots``)."""
    return np.hstack(
        [arr.flatten().to_numpy().reshape(len(arr), -1) for arr in (numeric, slots)],
        dtype=np.float32,
    )


def unpack_routed_rows(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the matrix decoded from ``inputs``, plus the row index and node id of each entry in ``roots``."""
    matrix = np.frombuffer(b"".join(table["inputs"].to_pylist()), np.float32).reshape(
        len(table), -1
    )
    roots = table["roots"].combine_chunks()
    return matrix, roots.value_parent_indices().to_numpy(), roots.flatten().to_numpy()


def find_ancestor_roots(nodes: Nodes, trees: int, node_ids: np.ndarray) -> np.ndarray:
    """Return the roots of the trees that contain ``node_ids``. The first ``trees`` nodes are the roots."""
    parents = np.arange(len(nodes.left))
    splits = np.flatnonzero(nodes.left != np.arange(len(nodes.left)))
    parents[nodes.left[splits]] = parents[nodes.left[splits] + 1] = splits
    while node_ids.max() >= trees:
        node_ids = np.unique(parents[node_ids])
    return node_ids


@dataclass(frozen=True)
class Rules:
    """Tree-building configuration and logic. ``columns`` maps each feature index to its ``input_matrix`` column."""

    settings: ExtraTrees
    measures: int
    columns: np.ndarray
    positive_weight: float

    def values(
        self, matrix: np.ndarray, rows: np.ndarray, features: np.ndarray
    ) -> np.ndarray:
        """Look up the rows' values at the given feature indices. One-hot features are 1 or 0."""
        raw = matrix.take(rows * matrix.shape[1] + self.columns.take(features))
        return (
            raw
            if len(self.columns) == self.measures
            else np.where(features < self.measures, raw, raw == features)
        )

    def descend(
        self, nodes: Nodes, matrix: np.ndarray, rows: np.ndarray, start_ids: np.ndarray
    ) -> np.ndarray:
        """Return the leaf that each row reaches from its starting node."""
        node_ids = start_ids.astype(np.intp)
        active = np.arange(len(rows))
        while len(active := active[nodes.left[node_ids[active]] != node_ids[active]]):
            ids = node_ids[active]
            node_ids[active] = nodes.left[ids] + (
                self.values(matrix, rows[active], nodes.place[ids]) > nodes.cut[ids]
            )
        return node_ids

    def follow(
        self,
        nodes: Nodes,
        roots: np.ndarray,
        batches: Iterable[pa.RecordBatch],
        limit: int,
    ) -> Iterator[tuple]:
        """Route encoded rows to their leaves in chunks of up to ``limit`` (row, root) pairs, but at least one row.

        Yields each chunk, its input matrix, and the row index and leaf id of every pair.
        """
        step = max(1, limit // len(roots))
        for chunk in (
            batch[start : start + step]
            for batch in batches
            for start in range(0, len(batch), step)
        ):
            matrix = input_matrix(chunk["point"], chunk["slots"])
            rows = np.arange(len(chunk)).repeat(len(roots))
            yield chunk, matrix, rows, self.descend(
                nodes, matrix, rows, np.tile(roots, len(chunk))
            )

    def may_split(self, level: Level) -> np.ndarray:
        """Return a mask of the nodes that are impure, have enough rows to split and are below ``max_depth``."""
        (total, positives), max_depth = level.counts, self.settings.max_depth
        below_max_depth = max_depth is None or level.depths < max_depth
        return (
            (positives > 0)
            & (positives < total)
            & (total >= 2 * self.settings.min_leaf_rows)
            & below_max_depth
        )

    def draw_places(self, seeds: np.ndarray) -> np.ndarray:
        """Sample sqrt(feature count) distinct feature indices with Floyd's algorithm, one column per node."""
        num_features = len(self.columns)
        sampled = np.empty((isqrt(num_features), len(seeds)), np.int32)
        for i, max_index in enumerate(range(num_features - len(sampled), num_features)):
            candidate = (
                derive_seeds(seeds, 3 + 2 * i) % np.uint64(max_index + 1)
            ).astype(np.int32)
            sampled[i] = np.where(
                (sampled[:i] == candidate).any(axis=0), max_index, candidate
            )
        return sampled

    @staticmethod
    def draw_cuts(
        seeds: np.ndarray, lowest: np.ndarray, highest: np.ndarray
    ) -> np.ndarray:
        """Draw a uniform threshold for each sampled feature, between its minimum and maximum within the node."""
        fractions = (
            derive_seeds(seeds, 4 + 2 * np.arange(len(lowest))[:, None])
            >> np.uint64(11)
        ) / 2.0**53
        return lowest + fractions * (highest.astype(float) - lowest)

    def leaves(self, level: Level, first: int) -> Nodes:
        """Create a leaf for each node in ``level``, with ids starting at ``first``."""
        neg_weight, pos_weight = self._weights(level.counts)
        size = len(neg_weight)
        vote = np.rint(VOTE_SCALE * pos_weight / (neg_weight + pos_weight)).astype(
            np.int64
        )
        return Nodes(
            np.zeros(size, np.int32),
            np.zeros(size),
            first + np.arange(size),
            vote,
            np.zeros(size),
        )

    def split(
        self, nodes: Nodes, node_ids: np.ndarray, level: Level, candidates: tuple
    ) -> tuple[Nodes, Level]:
        """Apply the lowest-impurity split to each node in ``level``; return the updated nodes and the new children.

        ``node_ids`` locates the level in ``nodes``. ``candidates`` holds the sampled features, their thresholds and the
        counts above those thresholds. A node stays a leaf if no candidate leaves enough rows on both sides.
        """
        features, thresholds, right = candidates
        left = level.counts[:, None] - right
        is_valid = np.minimum(left[0], right[0]) >= max(1, self.settings.min_leaf_rows)
        impurity = np.where(is_valid, self._gini(left) + self._gini(right), np.inf)
        splittable = np.flatnonzero(is_valid.any(axis=0))
        best = impurity[:, splittable].argmin(axis=0), splittable
        children = Level(
            derive_seeds(level.lots[splittable, None], [1, 2]).ravel(),
            level.depths[splittable].repeat(2) + 1,
            np.stack([left[:, *best], right[:, *best]], axis=2).reshape(2, -1),
        )
        first_child = len(nodes.left)
        parents = node_ids[splittable]
        updated = Nodes(
            *map(np.concatenate, zip(nodes, self.leaves(children, first_child)))
        )
        updated.place[parents], updated.cut[parents] = features[best], thresholds[best]
        updated.left[parents] = first_child + 2 * np.arange(len(splittable))
        updated.gain[parents] = self._gini(level.counts[:, splittable]) - impurity[best]
        return updated, children

    def grow(
        self,
        level: Level,
        matrix: np.ndarray,
        labels: np.ndarray,
        rows: np.ndarray,
        ids: np.ndarray,
    ) -> Nodes:
        """Grow a full subtree from each node in ``level``. The subtree roots come first in the result.

        ``ids`` holds the id of the node that each entry of ``rows`` is assigned to.
        """
        nodes = self.leaves(level, 0)
        while (can_split := self.may_split(level)).any():
            first = len(nodes.left) - len(can_split)
            order = np.flatnonzero(
                (ids >= first) & can_split.take(ids - first, mode="clip")
            )
            order = order[ids[order].argsort(kind="stable")]
            rows = rows[order]
            ids = ids[order]
            level = level.only(can_split)
            sizes = level.counts[0]
            features = self.draw_places(level.lots)
            values, starts = (
                self.values(matrix, rows, features.repeat(sizes, axis=1)),
                sizes.cumsum() - sizes,
            )
            cutoffs = self.draw_cuts(
                level.lots,
                *(op.reduceat(values, starts, 1) for op in (np.minimum, np.maximum)),
            )
            right = count_above(
                values, cutoffs.repeat(sizes, axis=1), labels[rows], starts
            )
            nodes, level = self.split(
                nodes,
                first + np.flatnonzero(can_split),
                level,
                (features, cutoffs, right),
            )
            goes_right = (nodes.left[ids] != ids) & (
                self.values(matrix, rows, nodes.place[ids]) > nodes.cut[ids]
            )
            ids = nodes.left[ids] + goes_right
        return nodes

    def _weights(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return counts[0] - counts[1], float(self.positive_weight) * counts[1]

    def _gini(self, counts: np.ndarray) -> np.ndarray:
        """Return the Gini impurity multiplied by the total sample weight."""
        neg_weight, pos_weight = self._weights(counts)
        return (
            2
            * neg_weight
            * pos_weight
            / np.where(counts[0] > 0, neg_weight + pos_weight, 1)
        )


def count_above(
    values: np.ndarray, thresholds: np.ndarray, labels: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Count total and positive rows above the thresholds, per feature and per row segment starting at ``offsets``."""
    packed_counts = np.add.reduceat(
        (values > thresholds) * (1 + (labels.astype(np.int64) << 32)), offsets, axis=1
    )
    return np.array([packed_counts & 0xFFFFFFFF, packed_counts >> 32])
