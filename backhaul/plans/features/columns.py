"""Jobs that each compute one feature group for every order."""

from pyspark.sql import DataFrame, SparkSession

from backhaul.features import history, sets, tables
from backhaul.functions.rules import DELIVERY_FLAGS, DELIVERY_GAP, ORDER_TIME_FLAGS
from backhaul.functions.sql import aliased_exprs
from backhaul.operators.profiling import correlations
from backhaul.operators.segments import overall_return_rate
from backhaul.roles import LABEL
from backhaul.runtime import checkpoint
from backhaul.sources.tables import read_history


def order_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the main model's calendar, value, risk and interaction features, which need no history."""
    orders = read_history(spark, data_dir)
    return tables.with_order_features(
        orders, tables.compute_high_value_cutoff(orders)
    ).selectExpr(
        "order_id",
        *sets.CALENDAR,
        "age_group",
        "is_high_discount",
        "low_rating_alert",
        "high_value_order",
        "discount_amount_ratio",
        "amount_per_item",
        "log_total_amount",
        "logistics_risk",
        *sets.CORE_FEATURE_CROSSES,
    )


def business_rule_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag risky buying patterns, such as impulse buys, bracketing and low-commitment cash orders."""
    flags = {"delivery_gap": DELIVERY_GAP} | ORDER_TIME_FLAGS | DELIVERY_FLAGS
    return read_history(spark, data_dir).selectExpr("order_id", *aliased_exprs(flags))


def multi_key_prior_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prior volume, return rate and mean amount for each order's customer, product and ten other keys."""
    return history.with_multi_key_history(read_history(spark, data_dir)).selectExpr(
        "order_id", *history.prior_columns()
    )


def customer_habit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the customer's typical discount, typical quantity and same-category returns before each order."""
    return history.with_behavior_history(read_history(spark, data_dir)).selectExpr(
        "order_id", *sets.BEHAVIOR
    )


def category_trailing_return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order's category return rate over the 90 days ending at that category's previous order.

    Orders with no previous order in their category fall back to the global rate, which does include later orders.
    """
    orders = read_history(spark, data_dir).select(
        "order_id", "order_date", "category", LABEL
    )
    features = history.with_category_history(orders, overall_return_rate(orders))
    return features.select(
        "order_id", "category", "window_orders", "return_rate_by_category"
    )


def feature_label_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between each numeric baseline feature and the label."""
    features = checkpoint(
        tables.with_baseline_features(read_history(spark, data_dir)).selectExpr(
            *sets.BASELINE, LABEL
        )
    )
    pairs = correlations(
        features, [name for name, dtype in features.dtypes if dtype != "string"]
    )
    label_pairs = pairs.filter(f"column_b = '{LABEL}' AND column_a != '{LABEL}'")
    return label_pairs.selectExpr("column_a AS feature", "pair_count", "correlation")
