"""Near-duplicate embedding detection using one small-world graph index per shard.

Identical vectors are deduplicated into one vertex. Each label's vertices are hash-partitioned into shards of bounded
size, each shard builds its graph once, and every vector then queries every shard of its label. A task searches a pair
of shards in both directions and emits only edge counts and a spanning forest, so large duplicate clusters never
produce pairwise output.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backhaul.llm.batches import to_list_array
from backhaul.llm.components import (
    connected_components,
    find_component_roots,
    with_component_id,
)
from backhaul.llm.rows import digest, group_key, checkpoint_and_release_shuffle
from backhaul.llm.small_world import DEGREE, QUERY_BATCH_SIZE, SmallWorld
from backhaul.operators.joins import lookup
from backhaul.runtime import parallelism

_NODE_SCHEMA = """space string, shards long, shard long, vertex long, count long,
    node long, vector array<double>, neighbours array<int>"""
_SEARCH_RESULT_SCHEMA = "vertex long, root long, links long, recall double"


@dataclass(frozen=True)
class GraphSearchConfig:
    """Search settings: vectors match at cosine similarity >= ``threshold``, with about ``shard_vectors`` per shard.

    Before each search, recall is measured against brute force on ``audit_queries`` real queries and as many synthetic
    probes placed right at the threshold from a node, the hardest matches to find. The beam width starts at
    ``first_beam`` and doubles until mean per-query recall reaches ``min_recall``.
    """

    threshold: float = 0.93
    shard_vectors: int = 16_384
    first_beam: int = 32
    min_recall: float = 0.999
    audit_queries: int = 256
    seed: int = 0


def find_embedding_components(
    vectors: DataFrame, config: GraphSearchConfig = GraphSearchConfig()
) -> DataFrame:
    """Cluster near-duplicate embeddings into connected components.

    Returns ``vec_id``, ``n_links``, ``component_id`` (the smallest id in the component), ``kept`` and
    ``audited_recall`` (the minimum over the searches that reported the vector).

    Only vectors with the same ``label`` and dimension are compared. A row matches nothing if its label is null or its
    ``embedding`` is null, empty, all zeros or contains a null or non-finite value. Every input row, including
    duplicates, yields an output row and counts towards its neighbours' ``n_links``. A component's id is null only if
    all its ids are null. Other columns are ignored, and empty input yields empty output.
    """
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    is_valid = (
        F.col("label").isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    space_key = group_key("label", F.size(vector))
    vector_digest = F.when(is_valid, digest(F.concat(space_key, F.to_json(vector))))
    rows = vectors.select(
        "vec_id",
        vector_digest.alias("digest"),
        space_key.alias("space"),
        vector.alias("vector"),
    )
    rows = checkpoint_and_release_shuffle(
        rows.withColumn("row_number", F.monotonically_increasing_id())
    )

    grouped = rows.filter("digest IS NOT NULL").groupBy("digest", "space", "vector")
    deduplicated = grouped.agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("count")
    )
    vertices = checkpoint_and_release_shuffle(
        deduplicated.withColumn("vertex", F.monotonically_increasing_id())
    )
    search_results = _search_shards(_build_graphs(vertices, config), config)

    totals = search_results.groupBy("vertex").agg(
        F.sum("links").alias("links"), F.min("recall").alias("audited_recall")
    )
    vertex_stats = vertices.join(totals, "vertex").selectExpr(
        "vertex", "digest", "first_id", "links + count - 1 AS n_links", "audited_recall"
    )
    components = checkpoint_and_release_shuffle(
        with_component_id(
            vertex_stats, connected_components(search_results.filter("vertex != root"))
        )
    )
    component_id = F.coalesce("component_id", "vec_id")
    return lookup(
        rows.select("vec_id", "digest", "row_number"),
        components,
        "digest",
        salt_from="row_number",
    ).select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
        "audited_recall",
    )


def _to_matrix(list_array: pa.ChunkedArray) -> np.ndarray:
    return list_array.combine_chunks().flatten().to_numpy().reshape(len(list_array), -1)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to unit length without overflow; zero vectors are left unchanged."""
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return scaled / np.maximum(
        np.linalg.norm(scaled, axis=1, keepdims=True), np.finfo(float).tiny
    )


def _build_graphs(vertices: DataFrame, config: GraphSearchConfig) -> DataFrame:
    """Build each shard's graph and return one row per ``node``, with ``neighbours`` from all layers, bottom first."""

    def build_shard_graph(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("digest")
        graph = SmallWorld.build(_l2_normalize(_to_matrix(shard["vector"])))
        neighbours = [
            np.concatenate(
                [layer[node] for layer in reversed(graph.layers) if node < len(layer)]
            )
            for node in range(len(shard))
        ]
        passthrough_columns = {
            name: shard[name]
            for name in ("space", "shards", "shard", "vertex", "count")
        }
        list_columns = {
            "vector": to_list_array(graph.vectors),
            "neighbours": to_list_array(neighbours),
        }
        return pa.table(
            passthrough_columns | {"node": np.arange(len(shard))} | list_columns
        )

    space_sizes = checkpoint_and_release_shuffle(vertices.groupBy("space").count())
    shard_counts = space_sizes.select(
        "space", F.ceil(F.col("count") / config.shard_vectors).alias("shards")
    )
    with_shard_counts = lookup(
        vertices, shard_counts, "space", salt_from="vertex", counts=space_sizes
    )
    sharded = with_shard_counts.withColumn(
        "shard", F.pmod(F.xxhash64(F.lit(config.seed), "digest"), "shards")
    )
    return _apply_per_group(
        sharded, ["space", "shard"], build_shard_graph, _NODE_SCHEMA
    )


def _search_shards(nodes: DataFrame, config: GraphSearchConfig) -> DataFrame:
    replicated = nodes.withColumn(
        "met", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    )
    paired = replicated.withColumns(
        {"low": F.least("shard", "met"), "high": F.greatest("shard", "met")}
    )
    return _apply_per_group(
        paired,
        ["space", "low", "high"],
        lambda pair: _search_shard_pair(pair, config),
        _SEARCH_RESULT_SCHEMA,
    )


def _apply_per_group(df: DataFrame, keys: list[str], func, schema: str) -> DataFrame:
    """Apply ``func`` per group, repartitioning explicitly so AQE doesn't coalesce the small but CPU-heavy partitions."""
    return checkpoint_and_release_shuffle(
        df.repartition(parallelism(df.sparkSession), *keys)
        .groupBy(*keys)
        .applyInArrow(func, schema)
    )


def _load_graph(nodes: pa.Table) -> SmallWorld:
    neighbours = nodes["neighbours"].combine_chunks()
    adjacency = neighbours.flatten().to_numpy().reshape(-1, 2 * DEGREE)
    base_offsets = (neighbours.offsets.to_numpy() - neighbours.offsets[0].as_py()) // (
        2 * DEGREE
    )
    layers = [
        adjacency[base_offsets[:size] + level]
        for level, size in enumerate(SmallWorld.layer_sizes(len(nodes))[::-1])
    ]
    return SmallWorld(_to_matrix(nodes["vector"]), layers[::-1])


def _blocks(count: int) -> list[slice]:
    return [
        slice(start, start + QUERY_BATCH_SIZE)
        for start in range(0, count, QUERY_BATCH_SIZE)
    ]


def tune_beam_width(
    graph: SmallWorld, queries: np.ndarray, config: GraphSearchConfig
) -> tuple[int, float]:
    """Double the beam width until it meets the recall target or covers the graph; return the width and its recall."""
    rng = np.random.default_rng(config.seed)
    targets = rng.permutation(graph.vectors)[: config.audit_queries]
    noise = rng.standard_normal(targets.shape)
    orthogonal = _l2_normalize(
        noise - targets * np.einsum("ij,ij->i", noise, targets)[:, None]
    )
    cosine = min(1.0, config.threshold + 1e-9)
    probes = _l2_normalize(cosine * targets + math.sqrt(1 - cosine**2) * orthogonal)
    eval_queries = np.vstack([rng.permutation(queries)[: config.audit_queries], probes])

    beam_width = config.first_beam
    while True:
        query_recalls = []
        for batch in _blocks(len(eval_queries)):
            ground_truth = eval_queries[batch] @ graph.vectors.T >= config.threshold
            found = (
                graph.within(eval_queries[batch], config.threshold, beam_width)
                & ground_truth
            ).sum(1)
            expected = ground_truth.sum(1)
            query_recalls += (found[expected > 0] / expected[expected > 0]).tolist()
        recall = float(np.mean(query_recalls or [1.0]))
        if recall >= config.min_recall or beam_width >= len(graph.vectors):
            return beam_width, recall
        beam_width *= 2


def _compute_edge_bitmap(
    left: SmallWorld, right: SmallWorld, config: GraphSearchConfig
) -> tuple[np.ndarray, float]:
    """Return a ``left`` x ``right`` bitmap of matches found in either direction, and the minimum audited recall."""
    bitmap = np.zeros((len(left.vectors), math.ceil(len(right.vectors) / 8)), np.uint8)
    recalls = []
    for query_graph, index_graph in (
        [(left, right)] if left is right else [(left, right), (right, left)]
    ):
        beam_width, recall = tune_beam_width(index_graph, query_graph.vectors, config)
        recalls.append(recall)
        for batch in _blocks(len(query_graph.vectors)):
            matches = index_graph.within(
                query_graph.vectors[batch], config.threshold, beam_width
            )
            if left is right:
                np.fill_diagonal(matches[:, batch], False)
            if query_graph is left:
                bitmap[batch] |= np.packbits(matches, axis=1)
            if query_graph is right:
                bitmap[:, batch.start // 8 : batch.stop // 8] |= np.packbits(
                    matches.T, axis=1
                )
    return bitmap, min(recalls)


def _search_shard_pair(nodes: pa.Table, config: GraphSearchConfig) -> pa.Table:
    """Return ``links`` and the local ``root`` for the matched vertices of two shards, or all vertices of one shard."""
    nodes = nodes.sort_by([("shard", "ascending"), ("node", "ascending")])
    shard_ids = nodes["shard"].to_numpy()
    multiplicities = nodes["count"].to_numpy()
    right_offset = int(np.searchsorted(shard_ids, shard_ids[-1]))
    right = _load_graph(nodes[right_offset:])
    bitmap, recall = _compute_edge_bitmap(
        _load_graph(nodes[:right_offset]) if right_offset else right, right, config
    )

    edge_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for batch in _blocks(len(bitmap)):
        src, dst = np.nonzero(np.unpackbits(bitmap[batch], axis=1).view(bool))
        src, dst = src + batch.start, dst + right_offset
        src, dst = src[src < dst], dst[src < dst]
        np.add.at(edge_counts, src, multiplicities[dst])
        np.add.at(edge_counts, dst, multiplicities[src])
        roots = find_component_roots(len(nodes), roots[src], roots[dst])[roots]
    vertices = nodes["vertex"].to_numpy()
    recalls = np.full(len(nodes), recall)
    result = pa.table(
        {
            "vertex": vertices,
            "root": vertices[roots],
            "links": edge_counts,
            "recall": recalls,
        }
    )
    return result.filter(edge_counts > 0) if right_offset else result
