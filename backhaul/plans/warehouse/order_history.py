"""Building, upserting and exporting the denormalized order table, and extracting its dimensions."""

from pyspark.sql import DataFrame, SparkSession

from backhaul.functions.sql import aliased_exprs, flag, literal, with_sql_columns
from backhaul.operators.joins import lookup, union_all, left_join_one_to_many
from backhaul.operators.star import denormalize, extract_dimension, merge_rows
from backhaul.runtime import spread
from backhaul.sources.csv_files import read_exported_csv
from backhaul.sources.schemas import ORDER_HISTORY_SCHEMA, SHOP_SCHEMAS
from backhaul.sources.store import Store
from backhaul.sources.tables import read_history, read_deduplicated, read_table

# Dimensions embedded in the denormalized table: dimension -> (shop table, key, name column, main attribute).
DIMENSIONS = {
    "customer": ("shop_customers", "customer_id", "customer_name", "membership_tier"),
    "product": ("shop_products", "product_id", "product_name", "category"),
    "courier": ("couriers", "courier_id", "courier_name", "courier_type"),
    "promotion": ("promotions", "promo_id", "promo_name", "promo_type"),
}


def build_order_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Denormalize the eight shop tables into the 65-column ``order_history``, written as Parquet and CSV.

    Each order appears once, with its latest score and return; unmatched joins yield nulls. Returns the main columns.
    """
    store = Store(spark, out_dir)
    history = store.write(
        "order_history",
        denormalize({name: read_table(spark, data_dir, name) for name in SHOP_SCHEMAS}),
    )
    store.write_csv("order_history_csv", history)
    return history.selectExpr(
        "order_id",
        "order_date",
        "customer_id",
        "membership_tier",
        "province",
        "product_id",
        "category",
        "supplier_name",
        "supplier_contact",
        "courier_name",
        "promo_name",
        "promo_discount_rate",
        "unit_price",
        "total_amount",
        "delay_days",
        "return_id",
        "return_date",
        "refund_amount",
        "score_id",
        "risk_score",
        "is_returned",
    )


def collect_labelled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join orders to return records, labelling each row by whether it matched rather than by the order's flag.

    Dimension IDs are selected from the dimension tables, so an unmatched foreign key becomes null.
    """
    dimension_columns = {
        "shop_customers": (
            "customer_id",
            "gender",
            "age",
            "membership_tier",
            "province",
        ),
        "shop_products": ("product_id", "category", "brand", "product_rating"),
        "couriers": ("courier_id", "courier_type"),
        "promotions": ("promo_id", "discount_rate"),
    }
    sale_columns = (
        "channel_type",
        "payment_method",
        "quantity",
        "unit_price",
        "total_discount_pct",
        "total_amount",
    )
    return_columns = ("return_date", "return_reason", "refund_amount")
    orders = read_deduplicated(
        spark,
        data_dir,
        "shop_orders",
        "order_date",
        *(key for key, *_ in dimension_columns.values()),
        *sale_columns,
    )
    dimension_exprs = []
    for name, (key, *attributes) in dimension_columns.items():
        table = read_table(spark, data_dir, name).selectExpr(
            key, f"{key} AS _{key}", *attributes
        )
        orders = lookup(
            orders,
            table,
            key,
            counts=read_table(spark, data_dir, "shop_orders").groupBy(key).count(),
        )
        dimension_exprs += [f"_{key} AS {key}", *attributes]
    returns = read_deduplicated(
        spark, data_dir, "order_returns", "order_id", *return_columns
    )
    labelled = left_join_one_to_many(orders, returns, "order_id", salt_from="return_id")
    return labelled.selectExpr(
        "order_id",
        "order_date",
        *dimension_exprs,
        *sale_columns,
        "return_id",
        *return_columns,
        f"{flag('return_id IS NOT NULL')} AS is_returned",
    ).withColumnRenamed("discount_rate", "promo_discount_rate")


def upsert_order_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the order feed into the stored ``order_history``, which is seeded from the input table on the first run.

    Feed values, including nulls, overwrite existing ones; in-progress orders are stored as not returned. The upsert
    is idempotent. Returns the main columns and each order's ``origin``: kept, inserted or updated.
    """
    store = Store(spark, out_dir)
    history = read_history(spark, data_dir)
    feed = with_sql_columns(
        read_deduplicated(spark, data_dir, "shop_orders"),
        {"is_returned": "coalesce(is_returned, 0)"},
    )
    current = store.read("order_history") if store.has("order_history") else history
    merged = store.write("order_history", merge_rows(current, feed, "order_id"))

    feed_ids = read_deduplicated(spark, data_dir, "shop_orders", "customer_id").select(
        "order_id"
    )
    updated_ids = (
        history.select("order_id")
        .join(feed_ids, "order_id", "left_semi")
        .selectExpr("order_id", "'updated' AS origin")
    )
    origins = feed_ids.join(updated_ids, "order_id", "left").na.fill(
        {"origin": "inserted"}
    )
    return merged.join(origins, "order_id", "left").selectExpr(
        "order_id",
        "customer_id",
        "order_date",
        "delivery_date",
        "total_amount",
        "category",
        "is_returned",
        "coalesce(origin, 'kept') AS origin",
    )


def sync_history_to_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the CSV export of the order history and read back the columns most prone to serialization errors.

    All values round-trip, except that empty strings are read back as null.
    """
    csv_path = Store(spark, out_dir).write_csv(
        "order_history_csv", spread(read_history(spark, data_dir), "order_id")
    )
    return read_exported_csv(spark, csv_path, ORDER_HISTORY_SCHEMA).selectExpr(
        "order_id",
        "order_date",
        "customer_name",
        "province",
        "registration_date",
        "product_name",
        "is_fragile",
        "promo_type",
        "payment_method",
        "total_discount_pct",
        "total_amount",
        "return_date",
        "return_reason",
        "shap_values",
        "is_returned",
    )


def extract_dimensions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract and write the customer, product, courier and promotion dimensions, using each member's first order.

    Returns one row per dimension member with its source order ID, name and main attribute.
    """
    history = read_history(spark, data_dir)
    dimension_tables = Store(spark, out_dir).write_all(
        {table: extract_dimension(history, table) for table, *_ in DIMENSIONS.values()}
    )
    return union_all(
        dimension_tables[table].selectExpr(
            *aliased_exprs(
                {
                    "dimension": literal(dimension),
                    "member_id": key,
                    "source_order_id": "source_order_id",
                    "member_name": name,
                    "attribute": attribute,
                }
            )
        )
        for dimension, (table, key, name, attribute) in DIMENSIONS.items()
    )
