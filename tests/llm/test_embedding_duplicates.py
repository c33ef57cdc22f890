import math
from collections import Counter

import numpy as np
import pytest

from backhaul.llm.embedding_duplicates import (
    GraphSearchConfig,
    tune_beam_width,
    find_embedding_components,
)
from backhaul.llm.queries import near_duplicate_embeddings
from backhaul.llm.small_world import SmallWorld
from backhaul.runtime import create_local_df
from tests.llm.brute_force import find_cosine_edges, find_component_ids
from tests.llm.samples import create_data_dir, add_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def assert_matches_brute_force(result_df, rows: list[tuple]) -> None:
    ids = [row[0] for row in rows]
    edges = find_cosine_edges(rows, 0.93)
    degrees = Counter(vertex for edge in edges for vertex in edge)
    expected = [
        (ids[row], degrees[row], root, ids[row] == root)
        for row, root in enumerate(find_component_ids(ids, edges))
    ]
    assert Counter(tuple(row[:4]) for row in result_df.collect()) == Counter(expected)


def test_tuning_widens_beam_to_reach_target_recall_on_held_out_queries():
    rng = np.random.default_rng(0)
    vectors = unit(rng.standard_normal((2500, 48)))
    graph = SmallWorld.build(vectors)
    queries = unit(vectors[:250] + 0.05 * rng.standard_normal((250, 48)))
    beam_width, recall = tune_beam_width(
        graph, vectors, GraphSearchConfig(first_beam=1)
    )
    expected = queries @ vectors.T >= 0.93
    actual = graph.within(queries, 0.93, beam_width)

    assert [len(layer) for layer in graph.layers] == [1, 10, 157, 2500]
    assert 1 < beam_width <= 128 and recall >= 0.999
    assert graph.within(queries, 0.93, 1).sum() < 0.99 * expected.sum() <= actual.sum()
    assert not (actual & ~expected).any()


@pytest.mark.parametrize("shard_vectors", [250, 16_384])
def test_large_clusters_and_borderline_pairs_match_brute_force_across_shard_sizes(
    spark, crowded, shard_vectors
):
    rng = np.random.default_rng(1)
    base_vectors = unit(rng.standard_normal((300, 16)))
    near_duplicates = [
        base_vectors[:150] + rng.normal(0, 0.09, (150, 16)),
        base_vectors[0] + rng.normal(0, 0.02, (200, 16)),
    ]
    vectors = rng.permutation(
        np.vstack(
            [
                base_vectors,
                *near_duplicates,
                base_vectors[[1] * 60],
                3 * base_vectors[2:4],
            ]
        )
    )
    rows = [
        (vec_id, vector, int(vec_id % 10 == 0))
        for vec_id, vector in enumerate(vectors.tolist())
    ]

    result_df = find_embedding_components(
        create_local_df(spark, rows, EMBEDDINGS_SCHEMA),
        GraphSearchConfig(shard_vectors=shard_vectors),
    )
    assert_matches_brute_force(result_df, rows)


def test_invalid_vectors_are_isolated_and_duplicate_rows_are_connected(spark, tmp_path):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0], 2),
        (23, [1.0, 2.0, 0.0], 1),
    ]
    rows += [
        (25, [1.0, 2.0], 1),
        (25, [1.0, 2.0], 1),
        (None, [1e38, 2e38], 1),
        (24, [1e-40, 2e-40], 1),
    ]
    rows += [
        (None, [5.0], 3),
        (26, [-5.0], 3),
        (27, [0.5] * 5000, 3),
        (28, [0.25] * 5000, 3),
    ]
    df = add_conflicting_columns(create_local_df(spark, rows, EMBEDDINGS_SCHEMA))

    assert_matches_brute_force(
        find_embedding_components(df, GraphSearchConfig(audit_queries=8)), rows
    )
    assert near_duplicate_embeddings(
        spark, create_data_dir(tmp_path, "embeddings", df.limit(0))
    ).isEmpty()
