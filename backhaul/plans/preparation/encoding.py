"""Jobs that fit encoders on the order history, save and reload them, and apply them to the order feed."""

from pyspark.sql import DataFrame, SparkSession

from backhaul.functions.sql import recode
from backhaul.operators.encoders import (
    TIER_ORDINALS,
    Scaler,
    SlotEncoder,
    TargetEncoder,
)
from backhaul.operators.star import attach_dimensions
from backhaul.sources.store import Store
from backhaul.sources.tables import read_history, read_deduplicated, read_table


def _read_enriched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = read_deduplicated(
        spark,
        data_dir,
        "shop_orders",
        "customer_id",
        "product_id",
        "channel_type",
        "payment_method",
    )
    return attach_dimensions(
        orders,
        {
            name: read_table(spark, data_dir, name)
            for name in ("shop_customers", "shop_products")
        },
    )


def _save_and_reload(encoder, store: Store):
    encoder.save(store, "encoder")
    return type(encoder).load(store, "encoder")


def target_encode_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Target-encode five categorical columns of the new orders with smoothed historical return rates."""
    columns = ("channel_type", "payment_method", "province", "category", "brand")
    encoder = _save_and_reload(
        TargetEncoder.fit(read_history(spark, data_dir), columns), Store(spark, out_dir)
    )
    encoded = encoder.transform(_read_enriched_orders(spark, data_dir))
    return encoded.selectExpr("order_id", *(f"{name}_enc" for name in columns))


def one_hot_encode_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """One-hot encode four columns of the new orders using historical categories, and ordinal-encode the tier."""
    columns = ("channel_type", "payment_method", "province", "category")
    encoder = _save_and_reload(
        SlotEncoder.fit(read_history(spark, data_dir), columns), Store(spark, out_dir)
    )
    return encoder.transform(_read_enriched_orders(spark, data_dir)).selectExpr(
        "order_id",
        "slot_count",
        "active_slots",
        "active_names",
        f"{recode('membership_tier', TIER_ORDINALS)} AS tier_ordinal",
    )


def standardize_new_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute and standardize six numeric columns of new orders with historical medians, means and std deviations."""
    columns = (
        "quantity",
        "unit_price",
        "total_discount_pct",
        "total_amount",
        "delivery_time_expected_days",
        "order_hour",
    )
    scaler = _save_and_reload(
        Scaler.fit(read_history(spark, data_dir), columns), Store(spark, out_dir)
    )
    scaled = scaler.transform(
        read_deduplicated(spark, data_dir, "shop_orders", *columns)
    )
    return scaled.selectExpr("order_id", *(f"{name}_z" for name in columns))
