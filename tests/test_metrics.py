import math

import pytest

from backhaul.functions import measures
from backhaul.operators import metrics
from backhaul.runtime import create_local_df
from tests.support import collect_by_key

CONFUSION_MATRIX_SCHEMA = "tp bigint, fp bigint, fn bigint, tn bigint"


def test_computes_metrics_and_cost_from_confusion_matrix(spark):
    counts_df = create_local_df(
        spark, [(2223, 411, 701, 6665), (0, 0, 0, 4)], CONFUSION_MATRIX_SCHEMA
    )
    mixed, all_negative = metrics.with_classification_metrics(
        counts_df, measures.DEPLOYMENT_COSTS
    ).collect()

    assert [
        mixed.accuracy,
        mixed.precision,
        mixed.recall,
        mixed.f1,
    ] == pytest.approx([0.8888, 0.8440, 0.7603, 0.7999], abs=5e-5)
    assert mixed.cost == 371_050
    assert [
        all_negative.accuracy,
        all_negative.precision,
        all_negative.recall,
        all_negative.f1,
    ] == [1, 0, 0, 0]


def test_score_at_threshold_is_positive_and_next_lower_double_is_negative(spark):
    rows = [
        (label, score)
        for k in range(1, 100)
        for label, score in ((1, k / 100), (0, math.nextafter(k / 100, 0)))
    ]
    sweep = collect_by_key(
        metrics.sweep_thresholds(
            create_local_df(spark, rows, "y_true int, probability double"), []
        ),
        "threshold_pct",
    )

    assert {k: (row["tp"], row["fp"]) for k, row in sweep.items()} == {
        k: (100 - k, 99 - k) for k in range(1, 100)
    }


def select_threshold(spark, counts: dict, policy: measures.ThresholdPolicy) -> int:
    sweep_df = create_local_df(
        spark,
        [(k, *cells) for k, cells in counts.items()],
        f"threshold_pct int, {CONFUSION_MATRIX_SCHEMA}",
    )
    return (
        metrics.choose_thresholds(sweep_df, [], {"only": policy}).first().threshold_pct
    )


def test_exact_ties_resolve_to_lowest_threshold(spark):
    # In double precision, 0.9 is closer to 0.8 than 0.7 is.
    assert (
        select_threshold(
            spark,
            {30: (4, 2, 1, 3), 40: (4, 0, 1, 5)},
            measures.target_accuracy_policy(0.80),
        )
        == 30
    )


def test_threshold_selection_is_exact_at_trillion_row_counts(spark):
    count = 10**12
    assert (
        select_threshold(
            spark,
            {
                30: (count, count + 1, count, count),
                40: (count, count, count, count + 1),
            },
            measures.BALANCED,
        )
        == 40
    )


def test_recall_floor_falls_back_to_highest_recall(spark):
    assert (
        select_threshold(
            spark, {20: (4, 50, 6, 40), 60: (3, 0, 7, 90)}, measures.RECALL_FLOOR
        )
        == 20
    )
    assert (
        select_threshold(
            spark,
            {10: (9, 0, 1, 90), 20: (3, 50, 7, 40), 60: (2, 0, 8, 90)},
            measures.RECALL_FLOOR,
        )
        == 20
    )
