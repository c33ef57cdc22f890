"""Task-local nearest-neighbour search: a median-split k-d tree with traversal vectorised across queries."""

from typing import NamedTuple

import numpy as np

_LEAF_SIZE = 16
_QUERY_BATCH_SIZE = 256


class Tree(NamedTuple):
    """A k-d tree, stored per level as the split axis and threshold of each node from left to right."""

    axes: list[np.ndarray]
    cuts: list[np.ndarray]


def grow(points: np.ndarray, depth: int) -> tuple[Tree, np.ndarray]:
    """Split ``depth`` times at the median of the highest-variance axis. Return the tree and each leaf's point indexes.

    Leaves are padded to equal size with out-of-range indexes, which do not refer to real points.
    """
    tree = Tree([], [])
    members = np.arange(len(points) + -len(points) % (1 << depth)).reshape(1, -1)
    for _ in range(depth):
        node_points = points[members % len(points)]
        axes = node_points.std(axis=1).argmax(axis=1)
        axis_values = node_points[np.arange(len(members)), :, axes]
        order = axis_values.argsort(axis=1)
        half = members.shape[1] // 2
        tree.axes.append(axes)
        tree.cuts.append(
            np.take_along_axis(axis_values, order[:, half - 1 : half + 1], axis=1).mean(
                axis=1
            )
        )
        members = np.take_along_axis(members, order, axis=1).reshape(-1, half)
    return tree, members


def find_containing_leaves(tree: Tree, queries: np.ndarray) -> np.ndarray:
    """Return the index of the leaf whose region contains each query."""
    nodes = np.zeros(len(queries), dtype=np.int32)
    for axes, thresholds in zip(*tree):
        nodes = 2 * nodes + (
            queries[np.arange(len(queries)), axes[nodes]] > thresholds[nodes]
        )
    return nodes


def leaves_within(
    tree: Tree, queries: np.ndarray, reach: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (query, leaf) index pairs, sorted by query, for leaves within each query's squared radius ``reach``."""
    query_idx = np.arange(len(queries))
    nodes = np.zeros(len(queries), dtype=np.int32)
    sq_gaps = np.zeros_like(queries)
    for axes, thresholds in zip(*tree):
        axis = axes[nodes]
        offsets = queries[query_idx, axis] - thresholds[nodes]
        parent_gaps = sq_gaps[np.arange(len(query_idx)), axis]
        child_gaps = np.maximum(
            parent_gaps[:, None], np.stack([offsets, -offsets], axis=1).clip(min=0) ** 2
        )
        parent, side = np.nonzero(
            child_gaps + (sq_gaps.sum(axis=1) - parent_gaps)[:, None]
            <= reach[query_idx, None]
        )
        query_idx = query_idx[parent]
        nodes = 2 * nodes[parent] + side
        sq_gaps = sq_gaps[parent]
        sq_gaps[np.arange(len(query_idx)), axis[parent]] = child_gaps[parent, side]
    return query_idx, nodes


def nearest(
    points: np.ndarray, queries: np.ndarray, count: int, reach: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find each query's ``count`` nearest points within the squared radius ``reach``.

    Return their indexes and squared distances, nearest first. Missing neighbours have an infinite distance.
    """
    tree, members = grow(
        points, (len(points) // (2 * max(_LEAF_SIZE, 2 * count))).bit_length()
    )
    padded = np.vstack(
        [points, np.full((members.size - len(points), points.shape[1]), np.inf)]
    )
    by_axis = [coordinate[members] for coordinate in padded.T]
    indexes = np.zeros((len(queries), count), dtype=int)
    distances = np.full((len(queries), count), np.inf)

    def compute_sq_distances(batch: np.ndarray, leaf: np.ndarray) -> np.ndarray:
        sq_distances = np.zeros((len(leaf), members.shape[1]))
        for axis, coordinates in enumerate(by_axis):
            offsets = coordinates.take(leaf, axis=0)
            offsets -= batch[:, axis, None]
            sq_distances += np.square(offsets, out=offsets)
        return sq_distances

    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch, limit = (
            queries[start : start + _QUERY_BATCH_SIZE],
            reach[start : start + _QUERY_BATCH_SIZE],
        )
        if members.shape[1] >= count:
            limit = np.minimum(
                limit,
                np.sort(
                    compute_sq_distances(batch, find_containing_leaves(tree, batch))
                )[:, count - 1],
            )
        query_idx, leaf = leaves_within(tree, batch, limit)
        pair_distances = compute_sq_distances(batch[query_idx], leaf)
        pair, position = np.divmod(
            np.flatnonzero(pair_distances <= np.nan_to_num(limit)[query_idx, None]),
            members.shape[1],
        )
        order = np.lexsort((pair_distances[pair, position], query_idx[pair]))
        pair, position = pair[order], position[order]
        rank = np.arange(len(pair)) - np.searchsorted(query_idx[pair], query_idx[pair])
        pair, position, rank = (
            values[rank < count] for values in (pair, position, rank)
        )
        indexes[start + query_idx[pair], rank] = members[leaf[pair], position]
        distances[start + query_idx[pair], rank] = pair_distances[pair, position]
    return indexes, distances
