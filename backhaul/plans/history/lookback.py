"""Analyses of customer order history that inform the choice of lookback windows."""

from pyspark.sql import DataFrame, SparkSession

from backhaul.features.history import (
    with_lagged_label_history,
    with_order_gaps,
    with_unknown_return_history,
)
from backhaul.functions.dates import elapsed_days, month_number, week_number
from backhaul.functions.numbers import ratio, ratio_or_zero
from backhaul.functions.sql import (
    literal,
    aliased_columns,
    stack_expr,
    with_sql_columns,
)
from backhaul.operators.joins import union_all, fill_missing_keys
from backhaul.operators.quantiles import quantile_summaries
from backhaul.operators.running import over
from backhaul.roles import LABEL, WINDOW_DAYS
from backhaul.runtime import checkpoint, create_local_df
from backhaul.sources.tables import read_history

LOOKBACK_DAYS = (7, 14, 30, 60, 90, 180, 365)


def _dated_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_history(spark, data_dir).filter("order_date IS NOT NULL")


def lookback_signal_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile customers' trailing return rate and order count over seven lookback windows, reporting completeness
    and correlation with the label."""
    expected_keys = [
        (measure, days)
        for measure in ("return_rate", "order_count")
        for days in LOOKBACK_DAYS
    ]
    unpivot_exprs = {
        i: (literal(m), literal(days), f"double(lagged_{m}_{days}d)")
        for i, (m, days) in enumerate(expected_keys)
    }
    unpivoted = with_lagged_label_history(
        _dated_orders(spark, data_dir), LOOKBACK_DAYS
    ).selectExpr(
        LABEL, stack_expr(unpivot_exprs, "place", "measure", "window_days", "value")
    )
    value_label_pairs = with_sql_columns(
        unpivoted, {"label": f"IF(value IS NULL, NULL, double({LABEL}))"}
    )
    has_variance = "min(value) < max(value) AND min(label) < max(label)"
    summary = value_label_pairs.groupBy("measure", "window_days").agg(
        *aliased_columns(
            {
                "non_null_count": "count(value)",
                "null_pct": "100 * count_if(value IS NULL) / count(1)",
                "zero_pct": ratio_or_zero("100 * count_if(value = 0)", "count(value)"),
                "std_dev": "stddev_samp(value)",
                "correlation": f"IF({has_variance}, covar_pop(value, label) / sqrt(var_pop(value) * var_pop(label)), NULL)",
            }
        )
    )
    return fill_missing_keys(
        summary,
        expected_keys,
        "measure string, window_days int",
        {"non_null_count": 0, "zero_pct": 0},
    )


def late_return_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per window length, the returns included in naive rolling counts that were unknown at order time."""
    count_cols = {
        days: (f"counted_returns_{days}d", f"unknown_returns_{days}d")
        for days in WINDOW_DAYS
    }
    orders = with_unknown_return_history(_dated_orders(spark, data_dir))
    window_counts = orders.selectExpr(
        stack_expr(count_cols, "window_days", "counted", "early")
    )
    agg_exprs = {
        "order_count": "count(1)",
        "counted_returns": "sum(counted)",
        "unknown_returns": "sum(early)",
        "leaking_orders": "count_if(early > 0)",
        "unknown_share": ratio_or_zero("sum(early)", "sum(counted)"),
    }
    summary = window_counts.groupBy("window_days").agg(*aliased_columns(agg_exprs))
    return fill_missing_keys(
        summary, zip(WINDOW_DAYS), "window_days int", dict.fromkeys(agg_exprs, 0)
    )


def customer_activity_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of months and weeks between customers' first and last orders that have an order or a return.

    Inactive periods are counted from the period numbers rather than materialized as rows.
    """
    grains = {"month": month_number("order_date"), "week": week_number("order_date")}
    orders = _dated_orders(spark, data_dir).selectExpr(
        "customer_id", LABEL, stack_expr(grains, "grain", "period")
    )
    periods = orders.groupBy("grain", "customer_id", "period").agg(
        *aliased_columns({"has_return": f"max({LABEL})"})
    )
    count_exprs = {
        "customer_periods": "max(period) - min(period) + 1",
        "active_periods": "count(1)",
        "return_periods": "sum(has_return)",
    }
    customer_counts = periods.groupBy("grain", "customer_id").agg(
        *aliased_columns(count_exprs)
    )
    totals = customer_counts.groupBy("grain").agg(
        *aliased_columns({name: f"sum({name})" for name in count_exprs})
    )
    return with_sql_columns(
        fill_missing_keys(
            totals, zip(grains), "grain string", dict.fromkeys(count_exprs, 0)
        ),
        {
            "active_pct": ratio("100 * active_periods", "customer_periods"),
            "return_pct": ratio("100 * return_periods", "customer_periods"),
        },
    )


def customer_timeline_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build frequency tables for days to return, days between a customer's orders, and returns per customer."""
    orders = read_history(spark, data_dir)
    measures = {
        "days_to_return": (
            orders.filter(f"{LABEL} = 1"),
            elapsed_days("order_date", "return_date"),
        ),
        "days_between_orders": (
            with_order_gaps(_dated_orders(spark, data_dir)),
            "gap_days",
        ),
        "returns_per_customer": (
            orders.groupBy("customer_id").agg(
                *aliased_columns({"returns": f"sum({LABEL})"})
            ),
            "returns",
        ),
    }
    values = union_all(
        df.selectExpr(f"{literal(measure)} AS measure", f"bigint({expr}) AS value")
        for measure, (df, expr) in measures.items()
    )
    return (
        values.filter("value IS NOT NULL")
        .groupBy("measure", "value")
        .agg(*aliased_columns({"frequency": "count(1)"}))
    )


def repeat_return_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentiles of the days between a customer's consecutive returned orders, excluding zero-day gaps."""
    gaps = with_order_gaps(_dated_orders(spark, data_dir).filter(f"{LABEL} = 1"))
    positive_gaps = checkpoint(gaps.select("gap_days").filter("gap_days > 0"))
    gap_count, quantiles = quantile_summaries(
        positive_gaps, ["gap_days"], [0.5, 0.75, 0.8, 0.9]
    )["gap_days"]
    return create_local_df(
        spark,
        [(gap_count, *quantiles)],
        "gap_count bigint, p50 double, p75 double, p80 double, p90 double",
    )


def customer_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each customer's monthly orders and returns from first to last order, zero-filling inactive months."""
    orders = with_sql_columns(
        _dated_orders(spark, data_dir),
        {"order_month": "trunc(date(order_date), 'month')"},
    )
    count_exprs = {"order_count": "count(1)", "return_count": f"sum({LABEL})"}
    active_months = orders.groupBy("customer_id", "order_month").agg(
        *aliased_columns(count_exprs)
    )
    next_active_month = f"lead(order_month) {over(['customer_id'], ['order_month'])}"
    month_ranges = with_sql_columns(
        active_months,
        {"until": f"coalesce(add_months({next_active_month}, -1), order_month)"},
    )
    all_months = month_ranges.selectExpr(
        "*",
        "posexplode(sequence(order_month, until, INTERVAL 1 MONTH)) AS (idle, month)",
    )
    return all_months.selectExpr(
        "customer_id",
        "month AS order_month",
        *(f"IF(idle = 0, {name}, 0) AS {name}" for name in count_exprs),
    )
