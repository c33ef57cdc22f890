"""Approximate nearest neighbours over all encoded features, using an IVF index (Jégou, Douze and Schmid, 2011).

Each point is assigned to the inverted list of its nearest centroid and probes its few nearest lists. The number of
probes is tuned empirically: a brute-force search for a sample of query points gives the recall at every probe
count.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backhaul.functions.sql import literal_list
from backhaul.operators import inverted_lists
from backhaul.operators.inverted_lists import (
    Points,
    fit_centroids,
    find_nearest_neighbours,
    nearest_lists,
)
from backhaul.operators.joins import top_n_per_key, lookup
from backhaul.operators.neighbours import (
    NEIGHBOURS_SCHEMA,
    POINT_COST,
    merge_nearest_neighbours,
)
from backhaul.operators.skew import slice_count
from backhaul.runtime import checkpoint

# Serialize this module with the task closure, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(inverted_lists)


@dataclass(frozen=True)
class IvfSearchConfig:
    """IVF index settings. ``recall`` is the target on the evaluation sample; its margin over 0.9 covers sampling error.

    Centroids are trained on ``samples_per_list`` points for each of at most ``max_lists`` lists, and recall is measured
    on ``audited_points`` more. These settings bound the data collected to the driver. Tasks process tiles of about
    ``tile_rows`` queries by ``tile_rows`` candidates.
    """

    recall: float = 0.93
    audited_points: int = 512
    least_visits: int = 6
    max_lists: int = 4_096
    samples_per_list: int = 48
    tile_rows: int = 16_384


@dataclass(frozen=True)
class NeighbourIndex:
    """An IVF index: its centroids (``centres``), the probes per query (``visits``) and the measured ``recall``.

    To bound tile size, each list's members are split into ``runs`` shards and its queries into ``parties`` shards.
    """

    centres: np.ndarray
    visits: int
    recall: float
    runs: list[int]
    parties: list[int]

    @classmethod
    def fit(
        cls,
        points: DataFrame,
        count: int,
        rows: int,
        search: IvfSearchConfig = IvfSearchConfig(),
    ) -> "NeighbourIndex":
        """Fit an index on ``rows`` points (at least two) that meets the target recall for ``count`` neighbours."""
        num_lists = min(math.ceil(math.sqrt(rows) / 5), search.max_lists)
        train_size = num_lists * search.samples_per_list
        sample_df = points.orderBy(
            F.xxhash64("order_id", F.lit("lists")), "order_id"
        ).limit(train_size + search.audited_points)
        sample_pdf = (
            sample_df.select("order_id", "point", "slots").toArrow().to_pandas()
        )
        sketches = Points.of(sample_pdf).sketch()
        eval_queries = Points.of(sample_pdf[-search.audited_points :])
        centroids = fit_centroids(sketches[:train_size], num_lists)

        query_indexes, list_ids = _find_exact_neighbour_lists(
            points, eval_queries, centroids, count
        )
        required_probes = (
            nearest_lists(centroids, eval_queries.sketch(), len(centroids)).argsort(
                axis=1
            )[query_indexes, list_ids]
            + 1
        )
        probes_for_recall = int(
            np.quantile(required_probes, search.recall, method="inverted_cdf")
        )
        num_probes = min(max(probes_for_recall, search.least_visits), len(centroids))
        probed_lists = nearest_lists(centroids, sketches, num_probes)

        def estimate_shard_counts(sample_list_ids: np.ndarray) -> list[int]:
            sizes = (
                np.bincount(sample_list_ids.ravel(), minlength=len(centroids))
                * rows
                / len(sample_pdf)
            )
            return (sizes // search.tile_rows + 1).astype(int).tolist()

        return cls(
            centroids,
            num_probes,
            float(np.mean(required_probes <= num_probes)),
            estimate_shard_counts(probed_lists[:, 0]),
            estimate_shard_counts(probed_lists),
        )

    def tiles(self, points: DataFrame) -> DataFrame:
        """Build the search's shuffle input: one row per point and tile in which it is a list member or a query."""
        centroids, num_probes = self.centres, self.visits

        def assign_probe_lists(
            batches: Iterator[pd.DataFrame],
        ) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield batch.assign(
                    lists=list(
                        nearest_lists(centroids, Points.of(batch).sketch(), num_probes)
                    )
                )

        vectors = points.select("order_id", "point", "slots")
        assigned = vectors.mapInPandas(
            assign_probe_lists, f"{vectors.schema.toDDL()}, lists array<int>"
        )
        exploded = assigned.selectExpr(
            *vectors.columns,
            "posexplode(array_prepend(lists, lists[0])) AS (visit, list)",
        )
        num_member_shards, num_query_shards = (
            f"array({literal_list(counts)})[list]"
            for counts in (self.runs, self.parties)
        )

        def build_shard_expr(hash_condition: str, count: str, alias: str) -> str:
            return f"explode(IF({hash_condition}, array(pmod(hash(order_id), {count})), sequence(0, {count} - 1))) AS {alias}"

        sharded = exploded.selectExpr(
            "*", build_shard_expr("visit = 0", num_member_shards, "run")
        )
        return sharded.selectExpr(
            "*", build_shard_expr("visit > 0", num_query_shards, "party")
        )

    def search(self, points: DataFrame, count: int, rows: int) -> DataFrame:
        """Return each ``order_id`` with its nearest ``neighbours`` in the lists it probes, excluding itself."""

        def search_tile(tile: pd.DataFrame) -> pd.DataFrame:
            members = tile[tile["visit"] == 0].sort_values("order_id")
            queries = tile[tile["visit"] > 0]
            if members.empty or queries.empty:
                return pd.DataFrame()
            candidates = Points.of(members)
            indexes, distances = zip(
                *find_nearest_neighbours(Points.of(queries), candidates, count + 1)
            )
            return queries[["order_id"]].assign(
                neighbours=list(candidates.ids[list(indexes)]),
                distances=list(distances),
            )

        tile_keys = ("list", "run", "party")
        num_partitions = slice_count(
            points.sparkSession, rows * self.visits, POINT_COST
        )
        by_tile = (
            self.tiles(points)
            .repartition(num_partitions, *tile_keys)
            .groupBy(*tile_keys)
        )
        return merge_nearest_neighbours(
            by_tile.applyInPandas(search_tile, NEIGHBOURS_SCHEMA), count
        )


def _find_exact_neighbour_lists(
    points: DataFrame, queries: Points, centroids: np.ndarray, count: int
) -> np.ndarray:
    """Run a brute-force search for ``queries`` and return the query index and list id of each true neighbour."""

    def search_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            candidates = Points.of(batch.sort_values("order_id"))
            indexes, distances = map(
                np.array, zip(*find_nearest_neighbours(queries, candidates, count + 1))
            )
            query_indexes = np.arange(len(indexes)).repeat(indexes.shape[1])
            neighbour_indexes = indexes.ravel()
            list_ids = nearest_lists(
                centroids, candidates.sketch()[neighbour_indexes], 1
            )[:, 0]
            pairs = {
                "asking": query_indexes,
                "home": list_ids,
                "order_id": candidates.ids[neighbour_indexes],
                "distance": distances.ravel(),
            }
            yield pd.DataFrame(pairs)[
                candidates.ids[neighbour_indexes] != queries.ids[query_indexes]
            ]

    schema = "asking long, home int, order_id string, distance double"
    pairs = points.select("order_id", "point", "slots").mapInPandas(
        search_batches, schema
    )
    nearest_pairs = top_n_per_key(
        pairs, ["asking"], ["distance", "order_id"], count, "rank"
    )
    return np.array(nearest_pairs.select("asking", "home").collect()).T


def close_neighbours(
    points: DataFrame,
    count: int,
    rows: int,
    search: IvfSearchConfig = IvfSearchConfig(),
) -> DataFrame:
    """Return each ``order_id`` with its approximate ``neighbours`` over ``point`` and the indicators in ``slots``.

    Neighbours are sorted nearest first, with ties broken by lower id. Recall of the ``count`` nearest is at least 0.9.
    Duplicate points are capped at ``count + 1`` before the search, since further copies can't be any point's
    neighbours; the excess duplicates reuse the first copy's result.
    """
    hashed = points.selectExpr(
        "order_id", "point", "slots", "xxhash64(point, slots) AS spot"
    )
    indexed_points = checkpoint(
        top_n_per_key(hashed, ["spot"], ["order_id"], count + 1, "copy")
    )
    num_indexed = indexed_points.count()
    neighbours = NeighbourIndex.fit(indexed_points, count, num_indexed, search).search(
        indexed_points, count, num_indexed
    )
    if num_indexed == rows:
        return neighbours
    neighbours = checkpoint(neighbours)
    representatives = (
        indexed_points.where("copy = 1")
        .select("order_id", "spot")
        .join(neighbours, "order_id")
    )
    neighbours_by_hash = representatives.selectExpr(
        "spot", f"slice(array_prepend(neighbours, order_id), 1, {count}) AS neighbours"
    )
    excess_duplicates = hashed.select("order_id", "spot").join(
        indexed_points.select("order_id"), "order_id", "left_anti"
    )
    return neighbours.union(
        lookup(excess_duplicates, neighbours_by_hash, "spot").select(
            "order_id", "neighbours"
        )
    )
