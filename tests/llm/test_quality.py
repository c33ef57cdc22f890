import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from backhaul.llm import quality
from backhaul.llm.quality import (
    QualityRules,
    drop_rejected,
    score_documents,
    compute_text_statistics,
)
from backhaul.llm.queries import quality_verdicts
from backhaul.llm.robust_covariance import (
    centre_and_whitener,
    log_determinant,
    robust_moments,
    find_mcd_support,
)
from tests.llm import brute_force
from tests.llm.samples import (
    documents,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import collect_by_key, collect_records, get_sample_data_dir


@given(
    st.lists(
        st.lists(st.sampled_from(["a ", "a a a a ", "b", "\n", "\r\n", "é#", " "])).map(
            "".join
        ),
        min_size=1,
    )
)
def test_text_statistics_match_brute_force(texts):
    for text, actual in zip(
        texts, compute_text_statistics(pa.array(texts), 8).to_pylist()
    ):
        expected = brute_force.text_statistics(text)
        assert all(
            actual[name] == value
            for name, value in expected.items()
            if name != "base_failed"
        )


def test_mcd_support_minimizes_covariance_determinant():
    points = np.random.default_rng(2).standard_t(2, size=(13, 2)) * 20
    min_log_det = min(
        log_determinant(points[list(subset)]) for subset in combinations(range(13), 8)
    )
    assert log_determinant(points[find_mcd_support(points)]) == pytest.approx(
        min_log_det
    )


def test_centre_and_covariance_are_robust_to_40_percent_outliers():
    rng = np.random.default_rng(0)
    inliers = rng.multivariate_normal([0, 0], [[100, 90], [90, 100]], 1200)
    centre, whitener = centre_and_whitener(
        robust_moments(np.vstack([inliers, rng.normal([25, -25], 8, (800, 2))]))
    )

    assert centre == pytest.approx([0, 0], abs=1.5)
    assert (
        np.linalg.norm(whitener @ [15, 15])
        < 2
        < 6
        < np.linalg.norm(whitener @ [15, -15])
    )


def test_baseline_is_fitted_per_language_and_source_and_robust_to_duplicates(
    spark, crowded
):
    def generate_uppercase_text(seed: int) -> str:
        return generate_text(seed, 150).upper()

    rows = [(i, generate_text(i, 150), "en", "web") for i in range(150)]
    rows += [
        (200 + i, generate_uppercase_text(i), "en", "telegrams") for i in range(40)
    ]
    junk_texts = [
        generate_uppercase_text(1),
        generate_text(2, 150).replace(" ", " ## "),
        re.sub(r"(\S+)", r"\1 \1 \1", generate_text(3, 50)),
    ]
    rows += [(1000 + i, junk_texts[i % 3], "en", "web") for i in range(600)]
    rows += [
        (2000, generate_text(5, 150), "en", "telegrams"),
        (300, generate_uppercase_text(6), "lonely", "web"),
    ]
    scored_by_id = collect_by_key(
        score_documents(documents(spark, rows), QualityRules(shard_rows=60)), "doc_id"
    )

    assert {doc_id: row["kept"] for doc_id, row in scored_by_id.items()} == {
        row[0]: row[0] < 1000 for row in rows
    }
    assert all(
        not row["base_failed"] and row["distance"] >= 0 for row in scored_by_id.values()
    )


@pytest.mark.parametrize("shard_rows", [70, 10_000])
def test_distances_match_unsharded_estimate_regardless_of_shard_size(spark, shard_rows):
    texts = [generate_text(i, 40 + i % 200) for i in range(500)]
    texts[::5] = [
        text.upper() if i % 2 else text.replace(" ", " ## ")
        for i, text in enumerate(texts[::5])
    ]
    scored_df = score_documents(
        documents(spark, list(enumerate(texts))), QualityRules(shard_rows=shard_rows)
    )
    actual = collect_records(
        scored_df.withColumn("features", quality._features()).orderBy("doc_id")
    )
    points = np.array([row["features"] for row in actual])
    centre, whitener = centre_and_whitener(robust_moments(points))

    expected = np.linalg.norm((points - centre) @ whitener.T, axis=1)
    assert [row["distance"] for row in actual] == pytest.approx(expected, rel=0.01)
    assert [row["kept"] for row in actual] == [i % 5 > 0 for i in range(500)]


def test_scores_and_filters_edge_case_rows(spark):
    docs = add_conflicting_columns(documents(spark, make_edge_case_documents()))
    expected = [
        {"doc_id": doc_id} | brute_force.text_statistics(text)
        for doc_id, text, *_ in make_edge_case_documents()
    ]
    actual = collect_records(score_documents(docs).select(*expected[0]))
    accepted_rows = collect_records(drop_rejected(docs))

    assert Counter(tuple(row.values()) for row in actual) == Counter(
        tuple(row.values()) for row in expected
    )
    passing_ids = [row["doc_id"] for row in expected if not row["base_failed"]]
    assert Counter(row["doc_id"] for row in accepted_rows) == Counter(passing_ids)
    assert list(accepted_rows[0]) == docs.columns
    assert score_documents(documents(spark, [])).isEmpty()


def test_quality_verdicts_agree_with_held_out_labels(spark):
    labels = spark.read.parquet(f"{get_sample_data_dir('sf0.01')}/labels.parquet")
    scored_rows = collect_records(
        quality_verdicts(spark, get_sample_data_dir("sf0.01"))
        .filter("NOT base_failed")
        .join(labels, "doc_id")
    )
    pass_rates = {
        label: np.mean([row["kept"] for row in scored_rows if row["quality"] == label])
        for label in (0, 1)
    }
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.05
