"""Exact classifier evaluation over tables with the columns ``y_true`` and ``probability``.

``keys`` are the grouping columns that identify models, splits or periods; all groups are evaluated in the same pass.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from backhaul.functions.measures import (
    METRICS,
    STANDARD_COSTS,
    MisclassificationCosts,
    ThresholdPolicy,
)
from backhaul.functions.numbers import ratio
from backhaul.functions.sql import (
    aliased_exprs,
    flag,
    aliased_columns,
    stack_expr,
    with_sql_columns,
)
from backhaul.operators.running import RunningTotal, running_totals
from backhaul.operators.splits import part
from backhaul.roles import SPLIT
from backhaul.runtime import checkpoint

_CLASS_COUNTS = {
    "positives": "count_if(y_true = 1)",
    "negatives": "count_if(y_true = 0)",
}


def confusion_cells(threshold: str = "0.5D") -> dict[str, str]:
    """Return aggregate expressions for ``tp``, ``fp``, ``fn`` and ``tn``; scores >= ``threshold`` predict positive."""
    return {
        "tp": f"count_if(y_true = 1 AND probability >= {threshold})",
        "fp": f"count_if(y_true = 0 AND probability >= {threshold})",
        "fn": f"count_if(y_true = 1 AND probability < {threshold})",
        "tn": f"count_if(y_true = 0 AND probability < {threshold})",
    }


def with_classification_metrics(
    counts: DataFrame, costs: MisclassificationCosts = STANDARD_COSTS
) -> DataFrame:
    """Add accuracy, precision, recall, F1 and cost to confusion counts."""
    return with_sql_columns(counts, METRICS | {"cost": costs.total})


def evaluate_at(
    scores: DataFrame,
    keys: Sequence[str],
    threshold: str = "0.5D",
    costs: MisclassificationCosts = STANDARD_COSTS,
) -> DataFrame:
    """Compute confusion counts and metrics per group at one threshold, which may be a column."""
    return with_classification_metrics(
        scores.groupBy(*keys).agg(*aliased_columns(confusion_cells(threshold))), costs
    )


def confusion_matrix(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot confusion counts into two rows per group, with columns ``actual_class``, ``pred_0`` and ``pred_1``."""
    return counts.selectExpr(
        *keys,
        stack_expr(
            {0: ("tn", "fp"), 1: ("fn", "tp")}, "actual_class", "pred_0", "pred_1"
        ),
    )


def sweep_thresholds(
    scores: DataFrame,
    keys: Sequence[str],
    costs: MisclassificationCosts = STANDARD_COSTS,
) -> DataFrame:
    """Compute confusion counts and metrics per group at every ``threshold_pct`` from 1 to 99.

    Scores are pre-aggregated into bins by the highest whole-percent threshold they meet, which reduces each group
    to at most 101 rows before any threshold is evaluated.
    """
    # 0.29 * 100 is just below 29 in floating point, so the rounded percent is checked against the threshold itself.
    rounded_pct = "rint(probability * 100)"
    bin_expr = f"int({rounded_pct}) - {flag(f'probability < {rounded_pct} / 100')}"
    bin_counts = (
        with_sql_columns(scores, {"reached": bin_expr})
        .groupBy(*keys, "reached")
        .agg(*aliased_columns(_CLASS_COUNTS))
    )
    histograms = bin_counts.groupBy(*keys).agg(
        *aliased_columns(
            {"steps": "collect_list(struct(reached, positives, negatives))"}
        )
    )

    def build_count_expr(count_field: str, comparison: str) -> str:
        matching_count = (
            f"IF(step.reached {comparison} threshold_pct, step.{count_field}, 0)"
        )
        return f"aggregate(steps, 0L, (total, step) -> total + {matching_count})"

    count_exprs = {
        "tp": build_count_expr("positives", ">="),
        "fp": build_count_expr("negatives", ">="),
        "fn": build_count_expr("positives", "<"),
        "tn": build_count_expr("negatives", "<"),
    }
    thresholds = histograms.selectExpr("*", "explode(sequence(1, 99)) AS threshold_pct")
    return with_classification_metrics(
        thresholds.selectExpr(*keys, "threshold_pct", *aliased_exprs(count_exprs)),
        costs,
    )


def choose_thresholds(
    sweep: DataFrame, keys: Sequence[str], policies: Mapping[str, ThresholdPolicy]
) -> DataFrame:
    """Select the best ``threshold_pct`` from a sweep for each group and ``policy``."""

    def build_best_threshold_expr(policy: ThresholdPolicy) -> str:
        sort_keys = ", ".join([*policy.merits, "-threshold_pct"])
        return f"max_by(threshold_pct, struct({sort_keys})) FILTER (WHERE {policy.considers})"

    best_thresholds = sweep.groupBy(*keys).agg(
        *aliased_columns(
            {
                f"_{name}": build_best_threshold_expr(policy)
                for name, policy in policies.items()
            }
        )
    )
    return best_thresholds.selectExpr(
        *keys,
        stack_expr({name: f"_{name}" for name in policies}, "policy", "threshold_pct"),
    )


def tune_then_test(
    sweep: DataFrame, keys: Sequence[str], policies: Mapping[str, ThresholdPolicy]
) -> DataFrame:
    """Choose thresholds on the validation split of a sweep and return the test split's rows at those thresholds."""
    best_thresholds = choose_thresholds(part(sweep, "validation"), keys, policies)
    return best_thresholds.join(
        part(sweep, "test").drop(SPLIT), [*keys, "threshold_pct"]
    )


def score_levels(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count ``positives`` and ``negatives`` per group and distinct probability, checkpointing the result for reuse."""
    return checkpoint(
        scores.groupBy(*keys, "probability").agg(*aliased_columns(_CLASS_COUNTS))
    )


def curve_points(score_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``point_no`` and cumulative ``tp`` and ``fp`` counts, using each distinct probability as the threshold."""
    increments = {"point_no": "1", "tp": "positives", "fp": "negatives"}
    preceding_totals = running_totals(
        with_sql_columns(score_counts, {"_descending": "0 - probability"}),
        [*keys, "_descending"],
        [
            RunningTotal(name, increment, tuple(keys))
            for name, increment in increments.items()
        ],
    )
    return with_sql_columns(
        preceding_totals,
        {
            name: f"coalesce({name}, 0) + {increment}"
            for name, increment in increments.items()
        },
    ).drop("_descending")


def compute_ranking_metrics(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute class counts, ROC ``auc`` (ties count half) and uninterpolated ``avg_precision`` per group."""
    sum_exprs = {
        "positives": "sum(positives)",
        "negatives": "sum(negatives)",
        "_pairs_won": "sum(negatives * (tp - positives / 2))",
        "_precision_mass": "sum(positives * (tp / (tp + fp)))",
    }
    totals = (
        curve_points(score_levels(scores, keys), keys)
        .groupBy(*keys)
        .agg(*aliased_columns(sum_exprs))
    )
    metric_exprs = {
        "auc": ratio("_pairs_won", "double(positives) * negatives"),
        "avg_precision": ratio("_precision_mass", "positives"),
    }
    return totals.selectExpr(
        *keys, "positives", "negatives", *aliased_exprs(metric_exprs)
    )
