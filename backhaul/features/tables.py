"""Transforms that add each model version's features to a wide order table.

History features are computed before scalar features to minimize the number of shuffled columns.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from backhaul.features import history, order_time, sets
from backhaul.functions.sql import flag, with_sql_columns
from backhaul.operators.quantiles import exact_quantile, exact_quantiles
from backhaul.operators.segments import overall_return_rate
from backhaul.roles import LABEL, ROW_IDS
from backhaul.runtime import checkpoint, run_concurrently

UPPER_QUARTILE = 0.75


def compute_high_value_cutoff(orders: DataFrame) -> float | None:
    """Return the cutoff for high-value orders: the upper quartile of ``total_amount``."""
    return exact_quantile(orders, "total_amount", UPPER_QUARTILE)


def with_order_features(
    orders: DataFrame, high_value_cutoff: float | None
) -> DataFrame:
    """Add the main model's features that don't depend on history."""
    high_value_flag = {
        "high_value_order": order_time.any_cutoff_flag(total_amount=high_value_cutoff)
    }
    return with_sql_columns(orders, order_time.ORDER_FEATURES | high_value_flag)


def with_main_features(orders: DataFrame, high_value_cutoff: float | None) -> DataFrame:
    """Add the ``sets.MAIN`` features using known-return history."""
    return with_order_features(
        history.with_known_return_history(orders), high_value_cutoff
    )


def with_known_return_features(orders: DataFrame) -> DataFrame:
    """Add the same features as ``with_main_features``, fitting the high-value cutoff on ``orders``."""
    cutoff, orders_with_history = run_concurrently(
        orders.sparkSession,
        lambda: compute_high_value_cutoff(orders),
        lambda: history.with_known_return_history(orders),
    )
    return with_order_features(orders_with_history, cutoff)


def with_safe_rolling_features(orders: DataFrame) -> DataFrame:
    """Add the features for ``sets.SAFE_ROLLING`` and its variants, with windows over strictly earlier orders."""
    return with_sql_columns(
        history.with_strict_window_history(orders), order_time.EARLY_FEATURES
    )


def _quartile_flags(orders: DataFrame) -> dict[str, str]:
    quantiles = exact_quantiles(
        orders, ["total_amount", "damage_rate", "avg_delivery_days"], [UPPER_QUARTILE]
    )
    (amount_cutoff,), (damage_cutoff,), (delivery_cutoff,) = quantiles.values()
    return {
        "high_value_order": order_time.any_cutoff_flag(total_amount=amount_cutoff),
        "logistics_risk": order_time.any_cutoff_flag(
            damage_rate=damage_cutoff, avg_delivery_days=delivery_cutoff
        ),
    }


def with_row_exclusive_features(orders: DataFrame) -> DataFrame:
    """Add the ``sets.MAIN`` features using all preceding rows as history, and recompute the stored counters."""
    flags, orders_with_history = run_concurrently(
        orders.sparkSession,
        lambda: _quartile_flags(orders),
        lambda: history.with_row_exclusive_history(orders),
    )
    return with_sql_columns(
        orders_with_history, order_time.ROW_EXCLUSIVE_FEATURES | flags
    )


def with_warehouse_features(orders: DataFrame) -> DataFrame:
    """Add the ``sets.MAIN`` features using the warehouse conventions and strictly earlier history."""
    flags, orders_with_history = run_concurrently(
        orders.sparkSession,
        lambda: _quartile_flags(orders),
        lambda: history.strict_history(orders),
    )
    return with_sql_columns(orders_with_history, order_time.WAREHOUSE_FEATURES | flags)


def with_baseline_features(orders: DataFrame) -> DataFrame:
    """Add the ``sets.BASELINE`` features, with customer and category windows shifted by one order."""
    customer_orders = orders.select(*ROW_IDS, LABEL, "total_amount")
    category_orders = orders.select("order_id", "order_date", "category", LABEL)
    customer_history, category_history = run_concurrently(
        orders.sparkSession,
        lambda: history.with_shifted_history(
            customer_orders, sets.BASELINE_WINDOW_DAYS
        ),
        lambda: history.with_category_history(
            category_orders, overall_return_rate(orders)
        ),
    )
    joined = orders.join(
        customer_history.selectExpr("order_id", *sets.BASELINE_HISTORY), "order_id"
    )
    joined = joined.join(
        category_history.select("order_id", "return_rate_by_category"), "order_id"
    )
    return with_sql_columns(joined, order_time.EARLY_FEATURES)


def with_prior_rate_features(
    orders: DataFrame, groupings: Sequence[str] = sets.REBALANCED_GROUPINGS
) -> DataFrame:
    """Add order-time features and prior return rates for the given groupings."""
    return with_sql_columns(
        history.with_multi_key_history(orders, groupings), order_time.MULTI_KEY_FEATURES
    )


def with_many_key_features(orders: DataFrame) -> DataFrame:
    """Add the ``sets.MULTI_KEY`` and ``sets.CUSTOMER_WINDOWS`` features."""
    customer_orders = orders.select(
        *ROW_IDS, LABEL, "category", "quantity", "total_discount_pct", "total_amount"
    )

    def build_customer_history() -> DataFrame:
        orders_with_history = history.with_strict_window_history(
            history.with_behavior_history(customer_orders),
            sets.CUSTOMER_WINDOW_DAYS,
            "cust",
        )
        return checkpoint(
            orders_with_history.selectExpr(
                "order_id", *sets.BEHAVIOR, *sets.CUSTOMER_WINDOWS
            )
        )

    prior_rates, customer_history = run_concurrently(
        orders.sparkSession,
        lambda: with_prior_rate_features(orders, tuple(history.PRIOR_GROUPINGS)),
        build_customer_history,
    )
    return with_sql_columns(
        prior_rates.join(customer_history, "order_id"),
        {"is_first_order": flag("cust_orders_before = 0")},
    )
