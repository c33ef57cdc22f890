"""Return rates and purchase behaviour cross-tabulated by pairs of dimensions."""

from pyspark.sql import DataFrame, SparkSession

from backhaul.features.order_time import FEATURE_CROSSES
from backhaul.functions.numbers import Bins
from backhaul.functions.rules import DELIVERY_FLAGS, DELIVERY_GAP, ORDER_TIME_FLAGS
from backhaul.functions.sql import (
    aliased_exprs,
    flag,
    literal,
    aliased_columns,
    stack_expr,
    with_sql_columns,
)
from backhaul.operators.joins import lookup, pick_per_key, fill_missing_keys
from backhaul.operators.segments import rate_correlations, rate_table, with_share
from backhaul.roles import LABEL
from backhaul.runtime import checkpoint
from backhaul.sources.tables import read_history

MIN_CELL_ORDERS = 10
PAYMENT_METHODS = ("COD", "Credit_Card", "Bank_Transfer")
RATING_GROUPS = Bins({"low": 3.5, "mid": 4.5, "high": 5.1}, includes_start=False)

_STUDIED_CROSSES = (
    "category_payment",
    "category_channel",
    "province_payment",
    "gender_province",
)


def cross_segment_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the order count and return rate for every cell of five feature crosses, flagging each cross's highest
    and lowest rate among cells with at least ``MIN_CELL_ORDERS`` orders."""
    crosses = {
        name: FEATURE_CROSSES[name] for name in (*_STUDIED_CROSSES, "category_province")
    }
    key_columns = ("cross_name", "first_value", "second_value")
    cell_key = "struct(first_value, second_value)"
    rates = checkpoint(
        rate_table(read_history(spark, data_dir), crosses, key_columns).drop(
            "return_count"
        )
    )
    sort_keys = {"highest": "-return_rate", "lowest": "return_rate"}
    extremes = (
        rates.filter(f"order_count >= {MIN_CELL_ORDERS}")
        .groupBy("cross_name")
        .agg(
            *aliased_columns(
                {
                    name: f"min_by({cell_key}, struct({expr}, {cell_key}))"
                    for name, expr in sort_keys.items()
                }
            )
        )
    )
    flag_exprs = [f"{cell_key} <=> {name} AS is_{name}" for name in sort_keys]
    return lookup(rates, extremes, "cross_name", salt_from=cell_key).selectExpr(
        *rates.columns, *flag_exprs
    )


def province_payment_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each province's order count and return percentage by main payment method, with a fixed output schema."""
    agg_exprs = {}
    for method in PAYMENT_METHODS:
        method_filter = f"payment_method = {literal(method)}"
        agg_exprs[f"{method.lower()}_orders"] = f"count_if({method_filter})"
        agg_exprs[f"{method.lower()}_return_pct"] = (
            f"100 * avg({LABEL}) FILTER (WHERE {method_filter})"
        )
    return (
        read_history(spark, data_dir)
        .filter("province IS NOT NULL")
        .groupBy("province")
        .agg(*aliased_columns(agg_exprs))
    )


def province_logistics_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize delivery performance, COD share, top courier and late vs. on-time return rates per province."""
    orders = read_history(spark, data_dir).filter("province IS NOT NULL")
    orders_with_delay = with_sql_columns(
        orders, {"gap": DELIVERY_GAP, "is_late": flag(f"{DELIVERY_GAP} > 0")}
    )
    courier_counts = (
        orders.filter("courier_name IS NOT NULL")
        .groupBy("province", "courier_name")
        .count()
    )
    top_couriers = pick_per_key(
        courier_counts, ["province"], ["-count", "courier_name"], last=False
    )
    summary = orders_with_delay.groupBy("province").agg(
        *aliased_columns(
            {
                "total_orders": "count(1)",
                "mean_delivery_days": "avg(delivery_days)",
                "mean_gap": "avg(gap)",
                "mean_damage_pct": "100 * avg(damage_rate)",
                "late_pct": "100 * avg(is_late)",
                "cod_pct": f"100 * avg({ORDER_TIME_FLAGS['is_cod']})",
                "return_pct": f"100 * avg({LABEL})",
                "return_pct_when_late": f"100 * avg({LABEL}) FILTER (WHERE is_late = 1)",
                "return_pct_when_on_time": f"100 * avg({LABEL}) FILTER (WHERE is_late = 0)",
            }
        )
    )
    return summary.join(
        top_couriers.selectExpr("province", "courier_name AS top_courier"),
        "province",
        "left",
    )


def behaviour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the label, delivery gap and risky purchase flags per category and province, in long format."""
    flags = ORDER_TIME_FLAGS | DELIVERY_FLAGS
    risk_flags = (
        "is_cod",
        "is_long_distance_cod",
        "is_high_friction",
        "is_bracketing",
        "is_fashion_tv",
        "is_impulse_buy",
        "is_low_commitment",
        "is_perfect_storm",
    )
    measures = {LABEL: LABEL, "delivery_gap": DELIVERY_GAP} | {
        name: flags[name] for name in risk_flags
    }
    orders = read_history(spark, data_dir).filter(
        "category IS NOT NULL AND province IS NOT NULL"
    )
    means = orders.groupBy("category", "province").agg(
        *aliased_columns({name: f"avg({expr})" for name, expr in measures.items()})
    )
    return means.selectExpr(
        "category",
        "province",
        stack_expr({name: name for name in measures}, "measure", "mean_value"),
    )


def return_reason_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each return reason's share of returns per category and per product rating group."""
    dimensions = {
        "category": ("category", "reason"),
        "rating_group": (RATING_GROUPS.label("product_rating"), "reason"),
    }
    returns = (
        read_history(spark, data_dir)
        .filter(f"{LABEL} = 1")
        .withColumnRenamed("return_reason", "reason")
    )
    key_columns = ("dimension", "segment", "return_reason")
    shares = with_share(
        rate_table(returns, dimensions, key_columns),
        key_columns[:2],
        "return_count",
        "share",
    )
    return shares.selectExpr(
        *key_columns, "return_count", *aliased_exprs({"share_pct": "100 * share"})
    )


def segment_signal_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson and Spearman correlations between each grouping's return rate and the label, to show
    whether feature crosses are more predictive than single features."""
    single_features = {
        "category": "category",
        "payment": "payment_method",
        "channel": "channel_type",
        "province": "province",
        "gender": "gender",
    }
    groupings = {name: (column, "''") for name, column in single_features.items()}
    groupings |= {name: FEATURE_CROSSES[name] for name in _STUDIED_CROSSES}
    rates = rate_table(
        read_history(spark, data_dir),
        groupings,
        ("feature", "first_value", "second_value"),
    )
    return fill_missing_keys(
        rate_correlations(rates, "feature"),
        zip(groupings),
        "feature string",
        {"order_count": 0},
    )


def timing_heatmap_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return rates for two heatmaps: channel by order hour, and province by delivery delay in days."""
    heatmaps = {
        "channel_hour": ("channel_type", "order_hour"),
        "province_delivery_gap": ("province", DELIVERY_GAP),
    }
    return rate_table(
        read_history(spark, data_dir), heatmaps, ("heatmap", "segment", "step")
    )
