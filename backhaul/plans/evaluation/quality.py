"""Evaluation metrics for stored model scores."""

from pyspark.sql import DataFrame, SparkSession

from backhaul.functions.measures import (
    DEPLOYMENT_COSTS,
    METRICS,
    PERFORMANCE_SCORE,
    RELEASE_RATINGS,
    rating,
)
from backhaul.functions.numbers import ratio
from backhaul.functions.sql import (
    aliased_exprs,
    aliased_columns,
    stack_expr,
    with_sql_columns,
)
from backhaul.operators import metrics
from backhaul.operators.joins import lookup
from backhaul.operators.running import with_row_number
from backhaul.roles import LABEL, SPLIT
from backhaul.runtime import checkpoint
from backhaul.sources.store import Store
from backhaul.sources.tables import read_history, read_table

MODEL = "model_version"


def _test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_scores").filter(f"{SPLIT} = 'test'")


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC AUC and average precision per model and split, without binning scores."""
    return metrics.compute_ranking_metrics(
        read_table(spark, data_dir, "model_scores"), [MODEL, SPLIT]
    )


def roc_pr_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC and precision-recall curves on the test set, with one point per distinct score."""
    score_counts = metrics.score_levels(_test_scores(spark, data_dir), [MODEL])
    class_counts = score_counts.groupBy(MODEL).agg(
        *aliased_columns({"returned": "sum(positives)", "kept": "sum(negatives)"})
    )
    rate_exprs = {
        "recall": ratio("tp", "returned"),
        "false_positive_rate": ratio("fp", "kept"),
        "precision": "tp / (tp + fp)",
    }
    return lookup(
        metrics.curve_points(score_counts, [MODEL]), class_counts, MODEL, "probability"
    ).selectExpr(
        MODEL,
        "point_no",
        "probability AS threshold",
        "tp",
        "fp",
        *aliased_exprs(rate_exprs),
    )


def per_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's test confusion matrix at threshold 0.5, with per-class precision, recall and F1."""
    counts = (
        _test_scores(spark, data_dir)
        .groupBy(MODEL)
        .agg(*aliased_columns(metrics.confusion_cells()))
    )
    # For class 0 (kept orders), positives and negatives are swapped.
    cells_by_class = {
        0: ("tn", "fp", "tn", "fn", "fp"),
        1: ("fn", "tp", "tp", "fp", "fn"),
    }
    class_counts = counts.selectExpr(
        MODEL,
        stack_expr(
            cells_by_class, "actual_class", "pred_0", "pred_1", "tp", "fp", "fn"
        ),
    )
    metric_exprs = {"support": "pred_0 + pred_1"} | {
        name: METRICS[name] for name in ("precision", "recall", "f1")
    }
    return class_counts.selectExpr(
        MODEL, "actual_class", "pred_0", "pred_1", *aliased_exprs(metric_exprs)
    )


def model_version_comparison(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank model versions on the test set at threshold 0.5, with cost per thousand orders and a letter rating.

    Rank 1 is the champion model. Writes ``version_comparison``.
    """
    model_metrics = with_sql_columns(
        metrics.evaluate_at(_test_scores(spark, data_dir), [MODEL]),
        {
            "test_rows": "tp + fp + fn + tn",
            "cost_per_1000": "1000D * cost / (tp + fp + fn + tn)",
            "rating": rating(RELEASE_RATINGS),
            "performance_score": PERFORMANCE_SCORE,
            "shortfall": f"-({PERFORMANCE_SCORE})",
            "inaccuracy": "-accuracy",
        },
    )
    ranked = with_row_number(
        checkpoint(model_metrics), ["shortfall", "inaccuracy", MODEL], "place"
    )
    return Store(spark, out_dir).write(
        "version_comparison",
        ranked.selectExpr(
            MODEL,
            "test_rows",
            "accuracy",
            "recall",
            "f1",
            "cost",
            "cost_per_1000",
            "rating",
            "performance_score",
            "int(place) AS model_rank",
        ),
    )


def monthly_score_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute performance, cost and drift metrics for the deployed risk score per calendar month."""
    scores = (
        read_history(spark, data_dir)
        .filter("order_date IS NOT NULL AND risk_score IS NOT NULL")
        .selectExpr(
            *aliased_exprs(
                {
                    "order_month": "trunc(date(order_date), 'month')",
                    "y_true": LABEL,
                    "probability": "double(risk_score)",
                }
            )
        )
    )
    drift_exprs = {
        "scored_orders": "count(1)",
        "return_rate": "avg(y_true)",
        "mean_score": "avg(probability)",
    }
    counts = scores.groupBy("order_month").agg(
        *aliased_columns(drift_exprs | metrics.confusion_cells())
    )
    monthly_metrics = metrics.with_classification_metrics(counts, DEPLOYMENT_COSTS)
    report = monthly_metrics.join(
        metrics.compute_ranking_metrics(scores, ["order_month"]), "order_month"
    )
    return report.selectExpr("order_month", *drift_exprs, *METRICS, "cost", "auc")
