import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from backhaul.llm import mixing
from backhaul.llm.hypergeometric import hypergeometric, multivariate_hypergeometric
from backhaul.llm.mixing import plan_mix, split_quotas
from backhaul.llm.queries import plan_standard_mix
from backhaul.llm.rows import uniform
from backhaul.runtime import create_local_df
from tests.llm.brute_force import split_words
from tests.llm.samples import (
    documents,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import collect_records

# Document count per source, with sources sorted by code point.
SOURCE_SIZES = {"B": 20, "a": 150, "b": 400, "é": 60, None: 30}
ROWS = [
    (1000 * source_index + i, generate_text(i, 5 + i % 40), "en", source)
    for source_index, (source, count) in enumerate(SOURCE_SIZES.items())
    for i in range(count)
]


def compute_capped_targets(sizes: list[int], weights: list[int]) -> list[float]:
    capped = set()
    while True:
        remaining_budget = 1.5 * sum(sizes) - sum(
            2 * sizes[source] for source in capped
        )
        scale = remaining_budget / sum(
            weight for source, weight in enumerate(weights) if source not in capped
        )
        targets = [
            2 * size if source in capped else scale * weights[source]
            for source, size in enumerate(sizes)
        ]
        if not (
            over_cap := {
                source
                for source, size in enumerate(sizes)
                if targets[source] > 2 * size
            }
        ):
            return targets
        capped |= over_cap


def test_hypergeometric_matches_exact_distribution(spark):
    sample_col = hypergeometric(
        F.lit(7), F.lit(5), F.lit(8), (F.col("id") + 0.5) / 4950
    )
    counts = Counter(row[0] for row in spark.range(4950).select(sample_col).collect())
    assert counts == {
        successes: 10 * math.comb(7, successes) * math.comb(5, 8 - successes)
        for successes in range(3, 8)
    }


def test_multivariate_hypergeometric_has_expected_total_means_and_variances(spark):
    counts = np.array([30_000, 0, 900, 12, 9_088])
    num_draws = 10_000
    sample_col = multivariate_hypergeometric(
        F.lit(counts.tolist()), F.lit(num_draws), 0, "id"
    )
    samples = np.array(
        [row[0] for row in spark.range(600).select(sample_col).collect()]
    )
    proportions = counts / counts.sum()

    assert (samples.sum(axis=1) == num_draws).all() and (samples <= counts).all()
    assert samples.mean(axis=0) == pytest.approx(
        num_draws * proportions, rel=0.01, abs=0.3
    )
    assert samples.var(axis=0) == pytest.approx(
        num_draws * proportions * (1 - proportions) * 0.75, rel=0.2
    )


@pytest.mark.parametrize("shards", [1, 5, 70])
def test_split_quotas_meets_quotas_and_balances_shards(spark, shards):
    quotas = {"a": 1000, "b": 37, "c": 1, "d": 0}
    allocations = collect_records(
        split_quotas(
            create_local_df(spark, quotas.items(), "source_key string, quota long"),
            shards,
            seed=3,
        )
    )
    totals = [
        sum(row["blocks"] for row in allocations if row["shard"] == shard)
        for shard in range(shards)
    ]

    assert {
        key: sum(row["blocks"] for row in allocations if row["source_key"] == key)
        for key in quotas
    } == quotas
    assert sum(totals) == 1038 and max(totals) - min(totals) <= 1


def test_source_totals_are_within_half_a_document_of_capped_targets(spark):
    mix = plan_standard_mix(documents(spark, ROWS))
    usage = collect_records(mix.usage())
    mixed_rows = collect_records(mix.rows())
    sizes = [
        sum(
            len(split_words(text))
            for _, text, _, row_source in ROWS
            if row_source == source
        )
        for source in SOURCE_SIZES
    ]
    doc_counts = Counter(row["doc_id"] for row in mixed_rows)

    assert len(usage) == len(ROWS) and set(doc_counts.values()) == {1, 2}
    assert all(row["taken"] == doc_counts[row["doc_id"]] * row["size"] for row in usage)
    assert Counter(
        (row["doc_id"], shard) for row in usage for shard in row["shards"]
    ) == Counter((row["doc_id"], row["shard"]) for row in mixed_rows)
    for source_index, target in enumerate(
        compute_capped_targets(sizes, [5, 2, 1, 5, 2])
    ):
        source_rows = [row for row in usage if row["doc_id"] // 1000 == source_index]
        assert all(
            (row["source_size"], row["target"])
            == pytest.approx((sizes[source_index], target))
            for row in source_rows
        )
        assert sum(row["taken"] for row in source_rows) == pytest.approx(target, abs=22)


def test_sampling_matches_sequential_reference_with_tied_draws(spark, monkeypatch):
    monkeypatch.setattr(
        mixing, "uniform", lambda *args: F.floor(uniform(*args) * 20) / 20
    )
    weights = create_local_df(
        spark, [("a", 3.0), ("b", 1.0), (None, 1.0)], "source string, weight double"
    )
    mix = plan_mix(
        documents(spark, ROWS), weights, budget=0.6, block_words=200, shards=3
    )
    candidates_df = mix.roster.withColumn("epoch", F.explode(F.lit([0, 1])))
    candidates = collect_records(
        candidates_df.withColumn("draw", mixing.uniform(0, "row_key", "copy", "epoch"))
    )
    shards = {
        (row["row_key"], row["epoch"]): row["shard"]
        for row in collect_records(mix.picks)
    }

    blocks = {}
    for source in collect_records(mix.sources):
        source_rows = [
            row for row in candidates if row["source_key"] == source["source_key"]
        ]
        cumulative_size = 0
        for row in sorted(
            source_rows, key=lambda row: (row["epoch"], row["draw"], row["row_key"])
        ):
            if (midpoint := cumulative_size + row["size"] / 2) < source["target"]:
                block = int(midpoint / source["target"] * source["quota"])
                blocks[row["row_key"], row["epoch"]] = row["source_key"], block
            cumulative_size += row["size"]

    assert shards.keys() == blocks.keys()
    block_counts = Counter(
        (source, shard)
        for source, _, shard in {(*block, shards[key]) for key, block in blocks.items()}
    )
    assert block_counts == {
        (source, shard): count
        for shard, source, count in split_quotas(mix.sources, 3, 0).collect()
    }


def test_mix_is_balanced_across_shards_and_independent_of_partitioning(spark, crowded):
    weights = create_local_df(
        spark, [("a", 1.0), ("b", 1.0), ("é", 0.0)], "source string, weight double"
    )

    def collect_mix(docs):
        rows = collect_records(
            plan_mix(
                docs, weights, budget=0.5, max_epochs=3, block_words=30, shards=3
            ).rows()
        )
        return [
            (row["shard"], row["source"], row["doc_id"], row["epoch"]) for row in rows
        ]

    actual = collect_mix(documents(spark, ROWS))
    assert actual == collect_mix(documents(spark, ROWS[::-1]).repartition(3))
    assert len(set(row[2:] for row in actual)) == len(actual)
    counts = Counter(row[:2] for row in actual)
    assert counts == pytest.approx(
        {(shard, source): len(actual) / 6 for shard in range(3) for source in "ab"},
        rel=0.4,
    )


def test_mix_accounts_for_edge_case_rows_and_preserves_columns(spark):
    docs = add_conflicting_columns(documents(spark, make_edge_case_documents()))
    mix = plan_standard_mix(docs)
    usage = collect_records(mix.usage())
    mixed_rows = collect_records(mix.rows())

    assert Counter((row["doc_id"], row["size"]) for row in usage) == Counter(
        (doc_id, len(split_words(text)))
        for doc_id, text, *_ in make_edge_case_documents()
    )
    assert sum(row["taken"] for row in usage) == sum(
        len(split_words(row["text"])) for row in mixed_rows
    )
    assert sum(row["text"] == generate_text(7, 60) for row in mixed_rows) == 4
    assert list(mixed_rows[0]) == [*docs.columns, "epoch", "shard", "shuffle_key"]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_corpus_without_words_returns_empty_mix(spark, rows):
    mix = plan_standard_mix(documents(spark, rows))
    assert mix.rows().isEmpty()
    assert [(row["target"], row["taken"]) for row in collect_records(mix.usage())] == [
        (0, 0)
    ] * len(rows)
