"""Monthly drift monitoring for return rates and model inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backhaul.functions.numbers import clip
from backhaul.functions.sql import aliased_columns, stack_expr, with_sql_columns
from backhaul.functions.text import or_unknown
from backhaul.operators.running import (
    PRECEDING_ROWS_FRAME,
    RunningTotal,
    over,
    running_totals,
)
from backhaul.operators.star import attach_dimensions
from backhaul.roles import LABEL
from backhaul.runtime import checkpoint, run_concurrently
from backhaul.sources.tables import read_history, read_deduplicated, read_table

DRIFT_DIMENSIONS = ("category", "payment_method", "province")
MONITORED_NUMERIC_COLUMNS = (
    "age",
    "product_rating",
    "quantity",
    "unit_price",
    "total_discount_pct",
    "total_amount",
    "hist_order_count",
    "hist_return_rate",
)
MONITORED_TEXT_COLUMNS = (
    "channel_type",
    "payment_method",
    "membership_tier",
    "province",
    "category",
    "brand",
)

_MONTH = "trunc(date(order_date), 'month') AS order_month"
_VALUE_COLUMNS = ("feature", "is_number", "number", "text")


def segment_return_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the monthly return rate of each category, payment method and province with the previous month and
    with a cumulative baseline of all earlier months."""
    segments = stack_expr(
        {name: or_unknown(name) for name in DRIFT_DIMENSIONS}, "dimension", "segment"
    )
    segment_orders = (
        read_history(spark, data_dir)
        .filter("order_date IS NOT NULL")
        .selectExpr(segments, _MONTH, LABEL)
    )
    monthly_rates = segment_orders.groupBy("dimension", "segment", "order_month").agg(
        *aliased_columns(
            {
                "order_count": "count(1)",
                "return_count": f"sum({LABEL})",
                "return_rate": f"sum({LABEL}) / count(1)",
            }
        )
    )
    lag_window, baseline_window = (
        over(["dimension", "segment"], ["order_month"], frame)
        for frame in ("", PRECEDING_ROWS_FRAME)
    )
    is_consecutive_month = (
        f"lag(order_month) {lag_window} = add_months(order_month, -1)"
    )
    rates_with_baseline = with_sql_columns(
        monthly_rates,
        {
            "previous_rate": f"IF({is_consecutive_month}, lag(return_rate) {lag_window}, NULL)",
            "baseline_rate": f"sum(return_count) {baseline_window} / sum(order_count) {baseline_window}",
        },
    )
    return with_sql_columns(
        rates_with_baseline, {"drift": "return_rate - baseline_rate"}
    )


def _value_counts(orders: DataFrame, *group_by: str) -> DataFrame:
    """Count rows per monitored feature and value. Values are held in ``number`` or ``text``; nulls are preserved."""
    value_exprs = {
        name: ("true", f"double({name})", "''") for name in MONITORED_NUMERIC_COLUMNS
    }
    value_exprs |= {name: ("false", "0D", name) for name in MONITORED_TEXT_COLUMNS}
    counts = (
        orders.selectExpr(*group_by, stack_expr(value_exprs, *_VALUE_COLUMNS))
        .groupBy(*group_by, *_VALUE_COLUMNS)
        .count()
    )
    return checkpoint(
        with_sql_columns(
            counts, {"is_filled": "number IS NOT NULL AND text IS NOT NULL"}
        )
    )


def _sizes(counts: DataFrame, prefix: str, *group_by: str) -> DataFrame:
    agg_exprs = {
        f"{prefix}_count": "sum(count)",
        f"{prefix}_filled": "sum(IF(is_filled, count, 0))",
    }
    return counts.groupBy("feature", *group_by).agg(*aliased_columns(agg_exprs))


def input_drift_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model input's null rate and distance from the training distribution, per month of the feed.

    Uses the Kolmogorov-Smirnov statistic for numeric features and total variation distance for categorical ones. Both
    only need evaluating at values observed in the month, so the history is aggregated once, not replicated per month.
    """
    dimensions = {
        name: read_table(spark, data_dir, name)
        for name in ("shop_customers", "shop_products")
    }
    orders = read_deduplicated(spark, data_dir, "shop_orders").filter(
        "order_date IS NOT NULL"
    )
    feed_counts, history_counts = run_concurrently(
        spark,
        lambda: _value_counts(
            attach_dimensions(orders, dimensions).selectExpr("*", _MONTH), "order_month"
        ),
        lambda: _value_counts(read_history(spark, data_dir)),
    )
    sizes = checkpoint(
        _sizes(feed_counts, "order", "order_month").join(
            _sizes(history_counts, "history"), "feature", "left"
        )
    )

    padded_counts = history_counts.unionByName(
        with_sql_columns(feed_counts.drop("order_month"), {"count": "0L"})
    ).filter("is_filled")
    reference_counts = checkpoint(
        padded_counts.groupBy(*_VALUE_COLUMNS).agg(F.sum("count").alias("past"))
    )
    reference = running_totals(
        reference_counts,
        _VALUE_COLUMNS,
        [RunningTotal("past_below", "past", ("feature",))],
    )
    count_below = RunningTotal("below", "count", ("order_month", "feature"))
    monthly = running_totals(
        feed_counts.filter("is_filled"), ["order_month", *_VALUE_COLUMNS], [count_below]
    )
    joined = monthly.join(reference, list(_VALUE_COLUMNS)).join(
        sizes.filter("history_filled > 0"), ["order_month", "feature"]
    )

    cdf_diff_below = "abs(below / order_filled - past_below / history_filled)"
    cdf_diff_at = (
        "abs((below + count) / order_filled - (past_below + past) / history_filled)"
    )
    overlap = "sum(least(count / order_filled, past / history_filled))"
    distances = (
        joined.na.fill(0, ["below", "past_below"])
        .groupBy("order_month", "feature", "is_number")
        .agg(
            *aliased_columns(
                {
                    "distance": f"IF(is_number, max(greatest({cdf_diff_below}, {cdf_diff_at})), 1 - {overlap})"
                }
            )
        )
    )
    return sizes.join(distances, ["order_month", "feature"], "left").selectExpr(
        "order_month",
        "feature",
        "order_count",
        "(order_count - order_filled) / order_count AS null_share",
        "(history_count - history_filled) / history_count AS history_null_share",
        f"{clip('distance', 0, 1)} AS distance",
    )
