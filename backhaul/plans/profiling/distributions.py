"""Distributions and correlations of the order history's numeric columns."""

from pyspark.sql import DataFrame, SparkSession

from backhaul.functions.rules import DELIVERY_GAP
from backhaul.functions.sql import aliased_columns, stack_expr
from backhaul.operators import profiling
from backhaul.operators.quantiles import quantile_summaries
from backhaul.operators.segments import with_share
from backhaul.roles import LABEL
from backhaul.runtime import run_concurrently, create_local_df
from backhaul.sources.schemas import NUMERIC_COLUMNS
from backhaul.sources.tables import read_history

KEY_NUMERIC_COLUMNS = (
    "customer_age_days",
    "unit_price",
    "quantity",
    "total_discount_pct",
    "total_amount",
    "product_rating",
    "delivery_days",
    "delivery_time_expected_days",
    "hist_order_count",
    "hist_return_rate",
    "days_since_last_order",
)
HISTOGRAM_BINS = 30
CORRELATED_COLUMNS = 16


def numeric_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute central tendency, dispersion and shape statistics for the key numeric columns, with exact quartiles."""
    return profiling.describe_numbers(
        read_history(spark, data_dir), KEY_NUMERIC_COLUMNS
    )


def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the key numeric columns' quartiles and upper percentiles with one-pass sketches (0.1% rank error)."""
    return profiling.estimate_quantiles(
        read_history(spark, data_dir),
        KEY_NUMERIC_COLUMNS,
        (25, 50, 75, 80, 90),
        rank_error=0.001,
    )


def top_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full correlation matrix of the 16 numeric columns most correlated with the label."""
    pairs = profiling.correlations(
        read_history(spark, data_dir), NUMERIC_COLUMNS
    ).collect()
    ranked_columns = sorted(
        (-abs(p.correlation), p.column_a)
        for p in pairs
        if p.column_b == LABEL and p.correlation is not None
    )
    ranks = {
        name: rank
        for rank, (_, name) in enumerate(ranked_columns[:CORRELATED_COLUMNS], 1)
    }
    return create_local_df(
        spark,
        [
            (a, b, ranks[a], count, correlation)
            for a, b, count, correlation in pairs
            if a in ranks and b in ranks
        ],
        "column_a string, column_b string, rank_a int, pair_count bigint, correlation double",
    )


def histograms_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of five features for returned and non-returned orders, using 30 shared equal-width bins."""
    orders = read_history(spark, data_dir)
    features = {
        name: name
        for name in (
            "customer_age_days",
            "unit_price",
            "total_discount_pct",
            "product_rating",
        )
    }
    bins = profiling.equal_width_bins(
        orders, features | {"delivery_gap": DELIVERY_GAP}, HISTOGRAM_BINS
    )
    binned = orders.selectExpr(LABEL, stack_expr(bins, "feature", "bin_no")).filter(
        "bin_no IS NOT NULL"
    )
    counts = binned.groupBy("feature", LABEL, "bin_no").agg(
        *aliased_columns({"order_count": "count(1)"})
    )
    return with_share(counts, ["feature", LABEL], "order_count", "share")


def discount_spread_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact five-number summary of the discount for returned and non-returned orders."""
    orders = read_history(spark, data_dir)
    discount_exprs = [
        f"IF({LABEL} = {label}, total_discount_pct, NULL)" for label in (0, 1)
    ]
    observed_labels, summaries = run_concurrently(
        spark,
        lambda: {label for (label,) in orders.select(LABEL).distinct().collect()},
        lambda: quantile_summaries(
            orders, discount_exprs, [0, 0.25, 0.5, 0.75, 1]
        ).values(),
    )
    return create_local_df(
        spark,
        [
            (label, count, *quantiles)
            for label, (count, quantiles) in enumerate(summaries)
            if label in observed_labels
        ],
        "is_returned int, value_count bigint, min_value double, q1 double, median double, q3 double, max_value double",
    )
