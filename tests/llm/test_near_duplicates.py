import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from backhaul.llm import near_duplicates
from backhaul.llm.components import EDGE_SCHEMA, connected_components
from backhaul.llm.near_duplicates import (
    MinMaxHash,
    drop_near_duplicates,
    find_near_duplicate_components,
)
from backhaul.llm.queries import near_duplicate_documents
from backhaul.runtime import create_local_df
from tests.llm.brute_force import find_jaccard_edges, build_shingles, find_component_ids
from tests.llm.samples import (
    create_data_dir,
    documents,
    replace_random_words,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import collect_records


def compute_expected_rows(rows: list[tuple], shingle_words: int) -> Counter:
    ids = [row[0] for row in rows]
    shingle_sets = [build_shingles(row[1], shingle_words) for row in rows]
    components = find_component_ids(ids, find_jaccard_edges(shingle_sets))
    return Counter(
        (doc_id, len(shingles), root, doc_id == root)
        for doc_id, shingles, root in zip(ids, shingle_sets, components)
    )


def test_min_max_hash_is_unbiased_jaccard_estimator():
    words = [f"w{i}" for i in range(100)]
    shingle_sets = MinMaxHash(1).shingle_sets(
        pa.array([" ".join(words[:80]), " ".join(words[20:])])
    )
    matches = np.array(
        [
            np.equal(*MinMaxHash(1, seed=seed).signatures(shingle_sets))
            for seed in range(600)
        ]
    )

    assert [half.mean() for half in np.split(matches, 2, axis=1)] == pytest.approx(
        [0.6, 0.6], abs=0.01
    )
    assert matches.mean(axis=1).var() < 1.15 * 0.6 * 0.4 / matches.shape[1]


def test_edge_case_rows_and_pairs_at_threshold_match_brute_force(spark, tmp_path):
    threshold_rows = list(
        enumerate(
            ["a b c d e f", "A B C D E", "p q r s t", "p q r s", "É x", "é x"], 20
        )
    )
    rows = (
        make_edge_case_documents()
        + threshold_rows
        + [(13, replace_random_words(make_edge_case_documents()[-1][1], 1, 50))]
    )
    actual = near_duplicate_documents(
        spark,
        create_data_dir(
            tmp_path, "documents", add_conflicting_columns(documents(spark, rows))
        ),
    )

    assert Counter(map(tuple, actual.collect())) == compute_expected_rows(rows, 2)
    assert (21, 4, 20, False) in compute_expected_rows(rows, 2)


@pytest.mark.parametrize("crowd_chunks", [1, 100])
def test_chains_borderline_groups_and_shared_passages_match_brute_force(
    spark, crowded, monkeypatch, crowd_chunks
):
    monkeypatch.setattr(near_duplicates, "_CROWD_CHUNKS", crowd_chunks)
    monkeypatch.setattr(near_duplicates, "_CHUNK_LOAD", 50_000)
    chain = [generate_text(1, 150)]
    for step in range(25):
        chain.append(replace_random_words(chain[-1], step, 6))
    texts = chain + [
        replace_random_words(generate_text(2, 120), seed, 3 + seed % 4)
        for seed in range(80)
    ]
    texts += [
        f"{generate_text(3, 90)} {generate_text(100 + seed, 9 + seed % 9)}"
        for seed in range(60)
    ] + [generate_text(4, 40)] * 70
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    actual = find_near_duplicate_components(
        documents(spark, rows), MinMaxHash(shingle_words=2)
    )

    assert Counter(map(tuple, actual.collect())) == compute_expected_rows(rows, 2)


def test_prefix_filter_puts_every_similar_pair_in_a_shared_group(spark):
    rng = random.Random(2)
    shingle_sets = [
        set(rng.sample(range(start, start + 14), rng.randint(1, 13)))
        for start in (0, 3, 40)
        for _ in range(90)
    ]
    shingles_df = create_local_df(
        spark, enumerate(map(sorted, shingle_sets)), "vertex long, shingles array<long>"
    )
    members = collect_records(
        near_duplicates._build_prefix_filter_groups(shingles_df, MinMaxHash())
    )
    group_ids = [
        {row["head"] for row in members if row["vertex"] == vertex}
        for vertex in range(len(shingle_sets))
    ]
    edges = [(src, dst) for src, dst in find_jaccard_edges(shingle_sets) if src != dst]

    assert len(edges) > 100 and all(
        group_ids[src] & group_ids[dst] for src, dst in edges
    )


def test_avoids_all_pairs_comparison_for_texts_sharing_only_a_long_passage(
    spark, monkeypatch
):
    tile_inputs = []
    original_tiles = near_duplicates._tiles
    monkeypatch.setattr(near_duplicates, "_CHUNK_LOAD", 20_000)
    monkeypatch.setattr(
        near_duplicates,
        "_tiles",
        lambda unresolved_df: tile_inputs.append(unresolved_df)
        or original_tiles(unresolved_df),
    )
    suffixes = [
        " ".join(f"own{doc_id}x{i}" for i in range(8 + doc_id % 30))
        for doc_id in range(900)
    ]
    rows = [
        (doc_id, f"{generate_text(3, 100)} {suffix}")
        for doc_id, suffix in enumerate(suffixes)
    ]
    actual = find_near_duplicate_components(
        documents(spark, rows), MinMaxHash(shingle_words=2)
    )

    assert Counter(map(tuple, actual.collect())) == compute_expected_rows(rows, 2)
    # Nearly all rows start in one candidate group. Tiled groups must stay within the chunk limit (five rows per chunk).
    max_group_size = max(
        size for _, size in tile_inputs[0].groupBy("head").count().collect()
    )
    assert max_group_size <= 5 * (near_duplicates._CROWD_CHUNKS + 1)


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    docs = add_conflicting_columns(
        documents(
            spark,
            make_edge_case_documents()
            + [
                (30, generate_text(30, 200)),
                (31, replace_random_words(generate_text(30, 200), 0, 2)),
            ],
        )
    )
    deduplicated = collect_records(drop_near_duplicates(docs))

    assert Counter(row["doc_id"] for row in deduplicated) == Counter(
        [1, 2, 3, 4, 6, 7, 7, None, None, -11, 12, 30]
    )
    assert list(deduplicated[0]) == docs.columns


def test_empty_input_returns_no_components(spark):
    assert find_near_duplicate_components(documents(spark, [])).isEmpty()


def test_finds_connected_components_across_many_shards(spark, crowded):
    rng = random.Random(1)
    path = rng.sample(range(120), 120)
    edges = [
        *zip(path, path[1:]),
        *[(299, leaf) for leaf in range(200, 299)],
        (150, 150),
    ]
    edges += [(rng.randrange(120, 200), rng.randrange(120, 200)) for _ in range(40)]
    actual = connected_components(
        create_local_df(spark, rng.sample(edges, len(edges)), EDGE_SCHEMA),
        shard_links=70,
    )

    roots = find_component_ids(list(range(300)), edges)
    assert sorted(map(tuple, actual.collect())) == [
        (vertex, root) for vertex, root in enumerate(roots) if vertex != root
    ]
