"""Jobs for rule-based and legacy risk scores."""

from pyspark.sql import DataFrame, SparkSession

from backhaul.functions.explanations import last_entries, parse_weights
from backhaul.functions.rules import risk_signal
from backhaul.functions.sql import aliased_exprs, aliased_columns
from backhaul.operators.calibration import calibrate, tier_ranges
from backhaul.operators.relabelling import relabel, with_amount_rank
from backhaul.roles import LABEL
from backhaul.runtime import checkpoint
from backhaul.sources.store import Store
from backhaul.sources.tables import read_history, read_deduplicated


def rule_risk_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each order's return risk with fixed additive rules, without a trained model."""
    ranked = with_amount_rank(read_history(spark, data_dir))
    return ranked.selectExpr("order_id", "amount_rank", f"{risk_signal()} AS signal")


def relabel_by_risk_signal(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Derive labels in six iterations of recomputing customer history and labelling the riskiest orders as returned.

    Writes ``relabelled_orders``. Returns each order's final signal, label and recomputed prior return rate.
    """
    relabelled = Store(spark, out_dir).write(
        "relabelled_orders", relabel(read_history(spark, data_dir))
    )
    return relabelled.selectExpr(
        "order_id",
        "signal",
        f"{LABEL} AS label",
        "hist_return_rate AS prior_return_rate",
    )


def risk_tier_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate new risk scores by rank so that tier proportions and score ranges match the order history."""
    scores = checkpoint(
        read_deduplicated(spark, data_dir, "risk_scores", "risk_score").filter(
            "risk_score IS NOT NULL"
        )
    )
    calibrated = calibrate(
        scores, ["risk_score", "score_id"], read_history(spark, data_dir)
    )
    return calibrated.filter("new_tier IS NOT NULL").drop("risk_score")


def explanation_factor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stored SHAP values per risk tier and factor, skipping malformed explanations."""
    scores = read_deduplicated(
        spark, data_dir, "risk_scores", "risk_tier", "shap_values"
    ).selectExpr(
        *aliased_exprs(
            {
                "risk_tier": "coalesce(risk_tier, 'Not_Scored')",
                "weights": parse_weights("shap_values"),
            }
        )
    )
    weights = scores.selectExpr(
        "risk_tier", f"inline({last_entries('weights')}) AS (factor, weight)"
    )
    return (
        weights.filter("weight IS NOT NULL")
        .groupBy("risk_tier", "factor")
        .agg(
            *aliased_columns(
                {
                    "weight_count": "count(1)",
                    "mean_abs_weight": "avg(abs(weight))",
                    "min_weight": "min(weight)",
                    "max_weight": "max(weight)",
                }
            )
        )
    )


def risk_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calibration reference: order count, score range and observed return rate per stored risk tier."""
    return tier_ranges(read_history(spark, data_dir))
