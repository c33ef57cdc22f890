"""Point-in-time customer history lookups for orders."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from backhaul.features.history import (
    LIFETIME_COLUMNS,
    with_lifetime_history,
    strict_history,
    window_columns,
)
from backhaul.functions.sql import literal
from backhaul.runtime import create_local_df
from backhaul.sources.tables import read_history, read_deduplicated


def customer_lifetime_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each order's prior order count, return rate, recency and repeat purchase flag."""
    return with_lifetime_history(read_history(spark, data_dir)).selectExpr(
        "order_id", "customer_id", *LIFETIME_COLUMNS
    )


def history_as_of_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the customer's lifetime and 90-day aggregates from the history strictly before each incoming order."""
    incoming = read_deduplicated(
        spark, data_dir, "shop_orders", "customer_id", "order_date"
    )
    return strict_history(incoming, [90], read_history(spark, data_dir)).selectExpr(
        "order_id",
        "customer_id",
        "hist_order_count",
        "hist_return_count",
        "hist_return_rate",
        "hist_spend_sum",
        *window_columns([90]),
    )


def customer_history_at(
    history: DataFrame, customer_id: str, as_of: datetime
) -> DataFrame:
    """Return one customer's lifetime and 90-day aggregates strictly before ``as_of``, for ad hoc lookups."""
    schema = "order_id string, customer_id string, order_date timestamp_ntz"
    request_df = create_local_df(
        history.sparkSession, [("", customer_id, as_of)], schema
    )
    return strict_history(
        request_df, [90], history.filter(f"customer_id = {literal(customer_id)}")
    ).drop("order_id")
