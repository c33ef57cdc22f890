"""Jobs that tune decision thresholds on the validation set and evaluate them on the test set."""

from pyspark.sql import DataFrame, SparkSession

from backhaul.functions import measures
from backhaul.functions.measures import CONFUSION_COUNTS, METRICS
from backhaul.functions.sql import aliased_exprs, aliased_columns, stack_expr
from backhaul.operators.joins import lookup
from backhaul.operators.metrics import (
    choose_thresholds,
    evaluate_at,
    sweep_thresholds,
    tune_then_test,
)
from backhaul.roles import SPLIT
from backhaul.runtime import checkpoint, run_concurrently
from backhaul.sources.store import Store
from backhaul.sources.tables import read_history, read_table

MODEL = "model_version"

SCENARIOS = {
    "default": measures.FIXED_HALF,
    "lowest_cost": measures.LOWEST_COST,
    "best_f1": measures.BEST_F1,
    "highest_accuracy": measures.HIGHEST_ACCURACY,
    "accuracy_80": measures.target_accuracy_policy(0.80),
    "accuracy_85": measures.target_accuracy_policy(0.85),
}
POLICIES = {
    "balanced": measures.BALANCED,
    "recall_floor": measures.RECALL_FLOOR,
    "accuracy_first": measures.ACCURACY_FIRST,
}


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts, classification metrics and cost at 99 thresholds per model and split."""
    return sweep_thresholds(read_table(spark, data_dir, "model_scores"), [MODEL, SPLIT])


def threshold_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each model's threshold under three composite policies and report the test results."""
    test_metrics = tune_then_test(threshold_sweep(spark, data_dir), [MODEL], POLICIES)
    return test_metrics.selectExpr(
        MODEL, "policy", "threshold_pct", *CONFUSION_COUNTS, "cost"
    )


def threshold_scenario_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report each model's test metrics under six business threshold scenarios. Writes ``scenarios``."""
    test_metrics = tune_then_test(threshold_sweep(spark, data_dir), [MODEL], SCENARIOS)
    report = test_metrics.selectExpr(
        MODEL,
        "policy AS scenario",
        "threshold_pct",
        *CONFUSION_COUNTS,
        "cost",
        *METRICS,
    )
    return Store(spark, out_dir).write("scenarios", report)


def export_test_predictions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export each model's test predictions with outcomes at 0.5 and at the threshold that minimizes validation cost.

    Writes ``predictions``, a CSV copy, and a ``metric_summary`` for both thresholds.
    """
    store = Store(spark, out_dir)
    scores = read_table(spark, data_dir, "model_scores")
    test_scores = scores.filter(f"{SPLIT} = 'test'")
    validation_sweep = sweep_thresholds(
        scores.filter(f"{SPLIT} = 'validation'"), [MODEL]
    )
    riskiest_orders = test_scores.groupBy(MODEL).agg(
        *aliased_columns(
            {"riskiest": "min_by(order_id, struct(-probability, order_id))"}
        )
    )
    per_model = riskiest_orders.join(
        choose_thresholds(validation_sweep, [MODEL], {"cost": measures.LOWEST_COST}),
        MODEL,
        "left",
    )
    features = {
        f"feature_{name}": name
        for name in ("category", "payment_method", "total_amount")
    }
    enriched = lookup(
        test_scores, checkpoint(per_model.na.fill({"threshold_pct": 50})), MODEL
    ).join(
        read_history(spark, data_dir).selectExpr("order_id", *aliased_exprs(features)),
        "order_id",
        "left",
    )
    outcome_exprs = {
        "cost_threshold_pct": "threshold_pct",
        "result_default": measures.outcome("0.5D"),
        "result_optimal": measures.outcome("threshold_pct / 100"),
        "is_riskiest": "order_id = riskiest",
    }
    predictions = store.write(
        "predictions",
        enriched.selectExpr(
            MODEL,
            "order_id",
            "y_true",
            "probability",
            *aliased_exprs(outcome_exprs),
            *features,
        ),
    )
    scenario_predictions = predictions.selectExpr(
        "*",
        stack_expr(
            {"default": "50", "optimal": "cost_threshold_pct"},
            "scenario",
            "threshold_pct",
        ),
    )
    summary = evaluate_at(
        scenario_predictions,
        [MODEL, "scenario", "threshold_pct"],
        "threshold_pct / 100",
    )
    run_concurrently(
        spark,
        lambda: store.write_csv("predictions_csv", predictions),
        lambda: store.write("metric_summary", summary),
    )
    return predictions
