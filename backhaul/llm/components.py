"""Distributed connected components using sharded edge contraction and pointer jumping."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backhaul.llm.rows import checkpoint_and_release_shuffle
from backhaul.operators.joins import lookup

EDGE_SCHEMA = "vertex long, root long"


def find_component_roots(
    num_vertices: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Map vertices 0 to ``num_vertices`` - 1 to the smallest vertex reachable over the edges ``src[i]``-``dst[i]``."""
    roots = np.arange(num_vertices)
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _contract_edges(links: pa.Table) -> pa.Table:
    """Contract each connected component into a star centred on its smallest vertex."""
    endpoints = np.concatenate([links["vertex"].to_numpy(), links["root"].to_numpy()])
    vertices, indices = np.unique(endpoints, return_inverse=True)
    roots = vertices[find_component_roots(len(vertices), *np.split(indices, 2))]
    return pa.table(
        {"vertex": vertices[roots != vertices], "root": roots[roots != vertices]}
    )


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _contract_edges(pa.table(batch)).to_batches()


def connected_components(links: DataFrame, shard_links: int = 500_000) -> DataFrame:
    """Return each non-root ``vertex`` with its ``root``, the smallest vertex in its component.

    ``links`` holds undirected edges in the same two columns. Each task handles about ``shard_links`` edges. Edges are
    contracted before the first shuffle and then partitioned by their larger endpoint, so the hub of a large star never
    becomes a hot key.
    """
    forest = checkpoint_and_release_shuffle(
        links.select("vertex", "root").mapInArrow(_contract_batches, EDGE_SCHEMA)
    )
    while num_shards := math.ceil(forest.count() / shard_links):
        sharded = forest.withColumn(
            "shard", F.pmod(F.xxhash64("vertex"), F.lit(num_shards))
        )
        stars = checkpoint_and_release_shuffle(
            sharded.groupBy("shard").applyInArrow(_contract_edges, EDGE_SCHEMA)
        )
        if num_shards == 1:
            return stars
        parents = stars.groupBy("vertex").agg(
            F.min("root").alias("above"), F.max("root").alias("highest")
        )
        parents = checkpoint_and_release_shuffle(
            parents.withColumnRenamed("vertex", "root")
        )
        grandparents = checkpoint_and_release_shuffle(
            lookup(stars, parents.drop("highest"), "root", salt_from="vertex")
        )
        forest = checkpoint_and_release_shuffle(
            grandparents.select(
                "vertex", F.coalesce("above", "root").alias("root")
            ).distinct()
        )
        if (
            grandparents.filter("above IS NOT NULL").isEmpty()
            and parents.filter("above != highest").isEmpty()
        ):
            break
    return forest


def with_root(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``root`` of each row's ``vertex``, defaulting to the vertex itself if it is not in ``components``."""
    return df.join(components, "vertex", "left").withColumn(
        "root", F.coalesce("root", "vertex")
    )


def with_component_id(vertices: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``component_id``, the component's smallest ``first_id``, and ``leads``, which flags one vertex with that id.

    ``vertices`` must have one row per ``vertex`` and a unique ``digest``, which breaks ties between equal ids.
    """
    with_roots = checkpoint_and_release_shuffle(with_root(vertices, components))
    sort_key = F.struct(F.col("first_id").isNull(), "first_id", "digest")
    leaders = with_roots.groupBy("root").agg(
        F.min(sort_key).alias("leader"), F.count("*").alias("count")
    )
    leaders = checkpoint_and_release_shuffle(
        leaders.filter("count > 1").selectExpr(
            "root", "count", "leader.first_id", "leader.digest"
        )
    )
    component_ids = leaders.selectExpr(
        "root", "first_id AS component_id", "digest AS leader"
    )
    joined = lookup(
        with_roots, component_ids, "root", salt_from="vertex", counts=leaders
    )
    return joined.select(
        *vertices.columns,
        F.coalesce("component_id", "first_id").alias("component_id"),
        (F.coalesce("leader", "digest") == F.col("digest")).alias("leads"),
    )
