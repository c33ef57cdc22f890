"""Exact nearest-neighbour search for low-dimensional data.

A k-d tree partitions the space into cells with roughly equal row counts. Each point first searches its own cell, which
gives an upper bound on the distance to its true neighbours. It then searches only the other cells within that radius.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from backhaul.functions.draws import uniform
from backhaul.functions.sql import aliased_exprs, aliased_columns
from backhaul.operators import kdtree
from backhaul.operators.skew import SAMPLES_PER_SLICE, slice_count
from backhaul.runtime import checkpoint

# Serialize this module with the task closure, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(kdtree)

# Tiny random offset added to each point, so that any number of identical points can be split across cells.
_JITTER = 1e-9

# Approximate cost of processing one point, relative to one row of a window function.
POINT_COST = 8

NEIGHBOURS_SCHEMA = "order_id string, neighbours array<string>, distances array<double>"


def _build_partition_tree(coordinates: DataFrame, rows: int) -> kdtree.Tree:
    """Build a k-d tree of median splits from a few dozen sampled points per cell."""
    depth = (slice_count(coordinates.sparkSession, rows, POINT_COST) - 1).bit_length()
    sample = (
        coordinates.sample(
            min(1.0, (SAMPLES_PER_SLICE << depth) / rows), seed=0
        ).collect()
        if depth
        else []
    )
    return kdtree.grow(np.array(sample), depth)[0] if sample else kdtree.Tree([], [])


def nearest_neighbours(
    points: DataFrame, coordinates: Sequence[str], count: int, rows: int
) -> DataFrame:
    """Return each ``order_id`` with its ``neighbours``: the ids of the ``count`` nearest other points, nearest first.

    ``coordinates`` are non-null expressions on comparable scales; ``rows`` is the row count of ``points``.
    """
    jittered_exprs = {
        f"x{axis}": f"double({expr}) + {_JITTER}D * {uniform('order_id', f'jitter {axis}', 0)}"
        for axis, expr in enumerate(coordinates)
    }
    axes = list(jittered_exprs)
    jittered_points = points.selectExpr("order_id", *aliased_exprs(jittered_exprs))
    tree = _build_partition_tree(jittered_points.select(*axes), rows)
    num_cells = 1 << len(tree.cuts)

    def build_neighbour_columns(
        cell_points: pd.DataFrame, indexes: np.ndarray, distances: np.ndarray
    ) -> dict:
        ids = cell_points["order_id"].to_numpy()[indexes]
        sizes = np.isfinite(distances).sum(axis=1)
        return {
            "neighbours": [row[:size] for row, size in zip(ids, sizes)],
            "distances": [row[:size] for row, size in zip(distances, sizes)],
        }

    def assign_cells(batches):
        for batch in batches:
            yield batch.assign(
                cell=kdtree.find_containing_leaves(tree, batch[axes].to_numpy())
            )

    def search_local_cell(cell_points: pd.DataFrame) -> pd.DataFrame:
        vectors = cell_points[axes].to_numpy()
        indexes, distances = kdtree.nearest(
            vectors, vectors, count + 1, np.full(len(vectors), np.inf)
        )
        query_indexes, cell_ids = kdtree.leaves_within(tree, vectors, distances[:, -1])
        cells_to_search = np.split(
            cell_ids, np.searchsorted(query_indexes, np.arange(1, len(vectors)))
        )
        return cell_points.assign(
            **build_neighbour_columns(cell_points, indexes, distances),
            reach=distances[:, -1],
            visits=cells_to_search,
        )

    def search_remote_cell(
        queries: pd.DataFrame, cell_points: pd.DataFrame
    ) -> pd.DataFrame:
        if queries.empty or cell_points.empty:
            return pd.DataFrame()
        nearest = kdtree.nearest(
            cell_points[axes].to_numpy(),
            queries[axes].to_numpy(),
            count,
            queries["reach"].to_numpy(),
        )
        return queries[["order_id"]].assign(
            **build_neighbour_columns(cell_points, *nearest)
        )

    def group_by_cell(df: DataFrame):
        return df.repartitionById(num_cells, "cell").groupBy("cell")

    position_schema = ", ".join(f"{axis} double" for axis in axes) + ", cell int"
    assigned_points = jittered_points.mapInPandas(
        assign_cells, f"order_id string, {position_schema}"
    )
    local_schema = (
        f"{NEIGHBOURS_SCHEMA}, {position_schema}, reach double, visits array<int>"
    )
    local_results = checkpoint(
        group_by_cell(assigned_points).applyInPandas(search_local_cell, local_schema)
    )
    candidates = local_results.select("order_id", "neighbours", "distances")
    if num_cells > 1:
        queries_by_cell = group_by_cell(
            local_results.selectExpr(
                "order_id",
                *axes,
                "reach",
                "explode(array_remove(visits, cell)) AS cell",
            )
        )
        points_by_cell = group_by_cell(local_results.select("order_id", *axes, "cell"))
        candidates = candidates.union(
            queries_by_cell.cogroup(points_by_cell).applyInPandas(
                search_remote_cell, NEIGHBOURS_SCHEMA
            )
        )
    return merge_nearest_neighbours(candidates, count)


def merge_nearest_neighbours(candidates: DataFrame, count: int) -> DataFrame:
    """Merge candidate rows (``NEIGHBOURS_SCHEMA``) into each point's ``count`` nearest neighbours, excluding itself."""
    sorted_ids_expr = "sort_array(flatten(collect_list(arrays_zip(distances, neighbours)))).neighbours"
    neighbours_expr = (
        f"slice(array_remove(array_distinct({sorted_ids_expr}), order_id), 1, {count})"
    )
    return candidates.groupBy("order_id").agg(
        *aliased_columns({"neighbours": neighbours_expr})
    )
