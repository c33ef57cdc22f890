import random
from collections import Counter

import numpy as np
import pytest

from backhaul.llm.butterfly import Butterfly, Tally
from backhaul.llm.passages import remove_repeated_passages, rolling_hashes
from backhaul.llm.queries import repeated_passage_removal
from tests.llm.brute_force import remove_duplicate_spans, sha256, split_words
from tests.llm.samples import (
    create_data_dir,
    documents,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import collect_by_key


@pytest.mark.parametrize("length", [0, 4, 5, 300])
def test_rolling_hashes_match_polynomial_hash_of_each_window(length):
    symbols = np.random.default_rng(0).integers(2**64, size=length, dtype=np.uint64)
    modulus = 2**32 - 5
    base = 3**20
    windows = [symbols[start : start + 5].tolist() for start in range(length - 4)]
    expected = [
        sum(symbol * base**power for power, symbol in enumerate(window)) % modulus
        for window in windows
    ]
    assert rolling_hashes(symbols, 5, modulus, base).tolist() == expected


def test_edge_case_rows_and_passages_near_window_length_match_brute_force(
    spark, tmp_path
):
    rows = make_edge_case_documents() + [
        (50, "echo " * 36),
        (51, "once " * 35),
        (52, " ".join(make_edge_case_documents()[-1][1].split()[-40:])),
    ]
    for length in (34, 35, 60):
        passage = generate_text(length + 1000, length)
        rows += [
            (length * 10, f"first {passage} end"),
            (length * 10 + 1, "second\t" + passage.replace(" ", " \n")),
        ]
    actual = repeated_passage_removal(
        spark,
        create_data_dir(
            tmp_path, "documents", add_conflicting_columns(documents(spark, rows))
        ),
    )

    assert Counter(map(tuple, actual.collect())) == Counter(
        (
            row[0],
            len(split_words(row[1])),
            len(split_words(row[1])) - len(remaining_words),
            sha256(" ".join(remaining_words)),
        )
        for row, remaining_words in zip(
            rows, remove_duplicate_spans([row[1] for row in rows], 35)
        )
    )


@pytest.mark.parametrize(("blocks", "hops"), [(100, 1), (170_000, 2), (17_000_000, 3)])
def test_block_sends_deduplicated_fingerprints_with_bounded_fan_out(blocks, hops):
    network = Butterfly.spanning(blocks, 512)
    rng = np.random.default_rng(0)
    fingerprints = np.tile(rng.integers(2**64, size=50_000, dtype=np.uint64), 2)
    routes = (fingerprints % network.places).astype(np.min_scalar_type(network.places))
    packets = Tally(network, 0, blocks - 1, fingerprints, routes).packets().to_pylist()

    assert network.hops == hops and blocks <= network.places < 1.02 * blocks
    assert len(packets) == network.radix <= 512 and all(
        packet["receiver"] < network.places for packet in packets
    )
    assert sum(len(packet["fingerprints"]) for packet in packets) == 8 * 50_000


@pytest.mark.parametrize("fan_out", [512, 5, 3])
def test_finds_repeats_across_blocks_and_merges_into_maximal_intervals(spark, fan_out):
    rng = random.Random(0)
    texts = [" ".join(rng.choices("abcd", k=rng.randrange(60))) for _ in range(150)]
    docs = documents(spark, list(enumerate(texts)))
    actual = collect_by_key(
        remove_repeated_passages(docs, 7, block_bytes=500, fan_out=fan_out), "doc_id"
    )

    for doc_id, remaining_words in enumerate(remove_duplicate_spans(texts, 7)):
        bounds = [
            bound
            for interval in actual[doc_id]["removed"]
            for bound in interval.values()
        ]
        assert actual[doc_id]["text"].split() == remaining_words
        assert (
            bounds == sorted(set(bounds))
            and sum(bounds[1::2]) - sum(bounds[::2]) == actual[doc_id]["n_removed"]
        )


def test_preserves_whitespace_in_remaining_text(spark):
    docs = add_conflicting_columns(
        documents(spark, [(1, " Title\n\nx y z\n  rest\tof it\n"), (2, "é x  y z")])
    )
    actual = collect_by_key(remove_repeated_passages(docs, 3), "doc_id")

    assert [actual[doc_id]["text"] for doc_id in (1, 2)] == [
        " Title\n\nrest\tof it\n",
        "é ",
    ]
    assert actual[1]["removed"] == [{"start": 1, "end": 4}]
    assert remove_repeated_passages(docs.limit(0)).isEmpty()
