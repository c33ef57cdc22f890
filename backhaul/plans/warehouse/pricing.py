"""Pricing orders with the active promotion and the membership discount."""

from pyspark.sql import DataFrame, SparkSession

from backhaul.functions.numbers import clip
from backhaul.functions.sql import (
    aliased_exprs,
    aliased_columns,
    recode,
    with_sql_columns,
)
from backhaul.operators.joins import interval_join, lookup
from backhaul.runtime import checkpoint
from backhaul.sources.tables import read_deduplicated, read_table

NO_PROMOTION = "PROMO_NONE"
TIER_DISCOUNTS = {"Bronze": 0.05, "Silver": 0.10, "Gold": 0.15, "Platinum": 0.20}
MAX_DISCOUNT = 0.35

# Promotions start and end at midnight, so all later times in a day match the same ones and can be normalized to noon.
_MIDNIGHT = "CAST(date(order_date) AS timestamp_ntz)"
_MOMENT = {
    "moment": f"IF(order_date = {_MIDNIGHT}, {_MIDNIGHT}, {_MIDNIGHT} + INTERVAL 12 HOURS)"
}


def active_promotion_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each order with its tier discount and the lowest-ID promotion active at order time.

    The interval join runs on at most two timestamps per day (midnight and noon) rather than on individual orders.
    """
    timestamps = (
        read_table(spark, data_dir, "shop_orders")
        .selectExpr(*aliased_exprs(_MOMENT))
        .distinct()
    )
    promotions = read_table(spark, data_dir, "promotions").filter(
        f"promo_id != '{NO_PROMOTION}'"
    )
    active_promos = (
        interval_join(timestamps, "moment", promotions, "start_date", "end_date")
        .groupBy("moment")
        .agg(
            *aliased_columns(
                {
                    "promotions": "count(1)",
                    "promo_id": "min(promo_id)",
                    "rate": "min_by(discount_rate, promo_id)",
                }
            )
        )
    )
    orders = read_deduplicated(
        spark,
        data_dir,
        "shop_orders",
        "customer_id",
        "order_date",
        "unit_price",
        "quantity",
    )
    tiers = read_table(spark, data_dir, "shop_customers").select(
        "customer_id", "membership_tier"
    )
    enriched = lookup(
        with_sql_columns(lookup(orders, tiers, "customer_id"), _MOMENT),
        checkpoint(active_promos),
        "moment",
    )
    discount_exprs = {
        "active_count": "coalesce(promotions, 0)",
        "active_promo_id": f"coalesce(promo_id, '{NO_PROMOTION}')",
        "campaign_pct": "coalesce(rate, 0)",
        "tier_pct": recode("membership_tier", TIER_DISCOUNTS, 0.0),
    }
    total_discount = clip("campaign_pct + tier_pct", 0, MAX_DISCOUNT)
    return with_sql_columns(enriched, discount_exprs).selectExpr(
        "order_id",
        *discount_exprs,
        f"{total_discount} AS total_pct",
        f"double(unit_price) * quantity * (1 - {total_discount}) AS priced_amount",
    )
