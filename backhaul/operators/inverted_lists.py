"""Task-local nearest-neighbour search in high dimensions: inverted lists (IVF) and exact distances within a tile."""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd

# For list assignment, one-hot features are hashed into this many dimensions, regardless of vocabulary size.
_HASHED_DIMENSIONS = 256
_KMEANS_ITERATIONS = 12
_QUERY_BATCH_SIZE = 256
# Candidates are pruned in sets of up to this size, based on each set's minimum distance.
_CANDIDATES_PER_SET = 32
# Squared norms up to this limit are safe in single precision.
_FLOAT32_LIMIT = 1e30


class Points(NamedTuple):
    """Encoded rows as arrays: ids, numeric features and one-hot slot indexes (-1 for none)."""

    ids: np.ndarray
    measures: np.ndarray
    slots: np.ndarray

    @classmethod
    def of(cls, rows: pd.DataFrame) -> "Points":
        """Build from a non-empty pandas DataFrame with ``order_id``, ``point`` and ``slots`` columns."""
        return cls(
            rows["order_id"].to_numpy(),
            np.stack(rows["point"]),
            np.stack(rows["slots"]).astype(int),
        )

    def sketch(self) -> np.ndarray:
        """Return dense vectors of bounded width: the numeric features followed by the hashed one-hot features."""
        hashed = np.zeros((len(self.ids), _HASHED_DIMENSIONS if self.slots.size else 0))
        for slot_ids in self.slots.T:
            hashed[np.arange(len(slot_ids)), slot_ids % _HASHED_DIMENSIONS] += (
                slot_ids >= 0
            )
        return np.hstack([self.measures, hashed])


def nearest_lists(centroids: np.ndarray, vectors: np.ndarray, count: int) -> np.ndarray:
    """Return the indexes of each vector's ``count`` nearest centroids in order. The first is its assigned list."""
    half_sq_norms = np.square(centroids).sum(axis=1) / 2
    batches = np.split(
        vectors, range(_QUERY_BATCH_SIZE, len(vectors), _QUERY_BATCH_SIZE)
    )
    return np.vstack(
        [
            (half_sq_norms - batch @ centroids.T)
            .argsort(axis=1)[:, :count]
            .astype(np.int32)
            for batch in batches
        ]
    )


def fit_centroids(vectors: np.ndarray, count: int) -> np.ndarray:
    """Fit up to ``count`` centroids with Lloyd's k-means, initialised from the first vectors."""
    centroids = vectors[:count]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = nearest_lists(centroids, vectors, 1)[:, 0]
        _, starts, sizes = np.unique(
            np.sort(assignments), return_index=True, return_counts=True
        )
        centroids = (
            np.add.reduceat(vectors[assignments.argsort(kind="stable")], starts)
            / sizes[:, None]
        )
    return centroids


class _Screen(NamedTuple):
    """Candidate pre-filter. Each column of ``factors`` is a candidate; its product with a query is their squared
    distance minus the query's squared norm. ``rounding`` bounds the error relative to the two points' squared norms.
    """

    factors: np.ndarray
    hosts: int
    sets: int
    kept: int
    rounding: float

    @classmethod
    def of(
        cls, candidates: np.ndarray, sq_norms: np.ndarray, kept: int, precision: type
    ) -> "_Screen":
        """Build a pre-filter for the ``kept`` nearest ``candidates``, given their squared norms."""
        num_candidates, num_dims = candidates.shape
        set_size = min(max(1, num_candidates // (16 * kept)), _CANDIDATES_PER_SET)
        num_sets = math.ceil(num_candidates / set_size)
        tolerance = (num_dims + 4) * float(np.finfo(precision).eps)
        factors = np.zeros((num_dims + 1, num_sets * set_size), precision)
        # Subtract each candidate's share of the error here, so one outlier doesn't loosen the bound for the rest.
        factors[:-1, :num_candidates], factors[-1, :num_candidates] = (
            -2 * candidates.T,
            (1 - tolerance) * sq_norms,
        )
        return cls(factors, num_candidates, num_sets, kept, tolerance)

    def candidates(
        self, queries: np.ndarray, sq_norms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (query, candidate) index pairs, sorted by query, that include the nearest candidates and all ties."""
        approx_scores = (
            np.hstack([queries, np.ones((len(queries), 1))], dtype=self.factors.dtype)
            @ self.factors
        )
        approx_scores[:, self.hosts :] = np.inf
        by_set = approx_scores.reshape(len(queries), -1, self.sets)
        set_minima = by_set.min(axis=1)
        bound = np.partition(set_minima, self.kept - 1, axis=1)[:, self.kept - 1]
        threshold = (
            bound + 12 * self.rounding * (sq_norms + np.abs(bound)) + 1 / _FLOAT32_LIMIT
        )
        query_idx, set_idx = np.nonzero(set_minima <= threshold[:, None])
        pair_idx, member_idx = np.nonzero(
            by_set[query_idx, :, set_idx] <= threshold[query_idx, None]
        )
        return query_idx[pair_idx], member_idx * self.sets + set_idx[pair_idx]


def find_nearest_neighbours(
    queries: Points, candidates: Points, count: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indexes and squared distances of each query's nearest candidates, breaking ties by lowest index."""
    # A one-hot feature present on only one side contributes to the norms, but not to any dot product.
    shared_slots = [
        np.setdiff1d(np.intersect1d(*pair), [-1])
        for pair in zip(queries.slots.T, candidates.slots.T)
    ]

    def get_vectors_and_sq_norms(
        points: Points, rows: slice
    ) -> tuple[np.ndarray, np.ndarray]:
        numeric = points.measures[rows]
        slots = points.slots[rows]
        one_hot = [
            slot_ids[:, None] == shared_ids
            for slot_ids, shared_ids in zip(slots.T, shared_slots)
        ]
        return np.hstack([numeric, *one_hot]), np.square(numeric).sum(axis=1) + (
            slots >= 0
        ).sum(axis=1)

    k = min(count, len(candidates.ids))
    max_sq_norm = max(
        np.square(points.measures).sum(axis=1).max() for points in (queries, candidates)
    )
    prefilter = _Screen.of(
        *get_vectors_and_sq_norms(candidates, slice(None)),
        k,
        np.float32 if max_sq_norm < _FLOAT32_LIMIT else np.float64
    )
    for start in range(0, len(queries.ids), _QUERY_BATCH_SIZE):
        # Dot products are fast but inexact, so use them only to prune. Compute the remaining distances per dimension.
        batch, sq_norms = get_vectors_and_sq_norms(
            queries, slice(start, start + _QUERY_BATCH_SIZE)
        )
        query_idx, candidate_idx = prefilter.candidates(batch, sq_norms)
        distances = np.zeros(len(candidate_idx))
        for query_col, candidate_col in zip(queries.measures.T, candidates.measures.T):
            distances += (
                query_col[start + query_idx] - candidate_col[candidate_idx]
            ) ** 2
        for query_col, candidate_col in zip(
            queries.slots[start + query_idx].T, candidates.slots[candidate_idx].T
        ):
            distances += (query_col != candidate_col) * np.add(
                query_col >= 0, candidate_col >= 0, dtype=int
            )
        offsets = np.searchsorted(query_idx, np.arange(len(batch)))
        top_k = np.lexsort((candidate_idx, distances, query_idx))[
            offsets[:, None] + np.arange(k)
        ]
        yield from zip(candidate_idx[top_k], distances[top_k])
