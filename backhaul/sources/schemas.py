"""Schemas for all tables, and validation rules for the text export."""

from collections.abc import Mapping

MONEY_TYPE = "decimal(10,2)"
RATE_TYPE = "decimal(5,4)"
TIMESTAMP_TYPE = "timestamp_ntz"

# Sentinel values for the return ID and the other return string columns of orders that were not returned.
NO_RETURN = "NO_RETURN"
NOT_RETURNED = "Not Returned"

# Schema of the denormalized order table, in column order.
ORDER_HISTORY_SCHEMA = {
    "order_id": "string",
    "order_date": TIMESTAMP_TYPE,
    "expected_delivery_date": TIMESTAMP_TYPE,
    "delivery_date": TIMESTAMP_TYPE,
    "customer_id": "string",
    "customer_name": "string",
    "customer_phone": "string",
    "gender": "string",
    "age": "int",
    "membership_tier": "string",
    "preferred_channel": "string",
    "province": "string",
    "registration_date": "date",
    "customer_age_days": "int",
    "product_id": "string",
    "product_name": "string",
    "category": "string",
    "brand": "string",
    "is_fragile": "boolean",
    "product_rating": "decimal(3,1)",
    "supplier_id": "string",
    "supplier_name": "string",
    "supplier_contact": "string",
    "courier_id": "string",
    "courier_name": "string",
    "courier_type": "string",
    "avg_delivery_days": "double",
    "damage_rate": "double",
    "coverage_region": "string",
    "promo_id": "string",
    "promo_name": "string",
    "promo_type": "string",
    "promo_discount_rate": "double",
    "promo_start_date": "date",
    "promo_end_date": "date",
    "channel_type": "string",
    "payment_method": "string",
    "quantity": "int",
    "unit_price": MONEY_TYPE,
    "tier_discount_pct": RATE_TYPE,
    "campaign_discount_pct": RATE_TYPE,
    "total_discount_pct": RATE_TYPE,
    "discount_applied_amount": MONEY_TYPE,
    "total_amount": MONEY_TYPE,
    "delivery_time_expected_days": "int",
    "delivery_days": "int",
    "delay_days": "int",
    "is_repurchased_item": "int",
    "order_hour": "int",
    "days_since_last_order": "int",
    "hist_order_count": "int",
    "hist_return_rate": "double",
    "return_id": "string",
    "return_date": TIMESTAMP_TYPE,
    "return_reason": "string",
    "return_scenario": "string",
    "item_condition": "string",
    "return_status": "string",
    "refund_amount": MONEY_TYPE,
    "score_id": "string",
    "risk_score": RATE_TYPE,
    "risk_tier": "string",
    "scored_at": TIMESTAMP_TYPE,
    "shap_values": "string",
    "is_returned": "int",
}

# Maps shop table columns to their names in the denormalized order table, where they differ.
HISTORY_COLUMN_NAMES = {
    "contact": "supplier_contact",
    "discount_rate": "promo_discount_rate",
    "start_date": "promo_start_date",
    "end_date": "promo_end_date",
}


def _get_history_column_types(*columns: str) -> dict[str, str]:
    return {
        name: ORDER_HISTORY_SCHEMA[HISTORY_COLUMN_NAMES.get(name, name)]
        for name in columns
    }


# Schemas of the eight normalized tables. The first column of each is its primary key.
SHOP_SCHEMAS = {
    "shop_orders": _get_history_column_types(
        "order_id",
        "customer_id",
        "product_id",
        "courier_id",
        "promo_id",
        "order_date",
        "expected_delivery_date",
        "delivery_date",
        "delivery_time_expected_days",
        "channel_type",
        "payment_method",
        "quantity",
        "unit_price",
        "tier_discount_pct",
        "campaign_discount_pct",
        "total_discount_pct",
        "discount_applied_amount",
        "total_amount",
        "delivery_days",
        "is_repurchased_item",
        "order_hour",
        "days_since_last_order",
        "hist_order_count",
        "hist_return_rate",
        "is_returned",
    ),
    "shop_customers": _get_history_column_types(
        "customer_id",
        "customer_name",
        "customer_phone",
        "gender",
        "age",
        "membership_tier",
        "preferred_channel",
        "province",
        "registration_date",
        "customer_age_days",
    ),
    "shop_products": _get_history_column_types(
        "product_id",
        "product_name",
        "category",
        "brand",
        "supplier_id",
        "unit_price",
        "is_fragile",
        "product_rating",
    ),
    "shop_suppliers": _get_history_column_types(
        "supplier_id", "supplier_name", "contact"
    ),
    "couriers": _get_history_column_types(
        "courier_id",
        "courier_name",
        "courier_type",
        "avg_delivery_days",
        "damage_rate",
        "coverage_region",
    ),
    "promotions": _get_history_column_types(
        "promo_id",
        "promo_name",
        "promo_type",
        "discount_rate",
        "start_date",
        "end_date",
    ),
    "order_returns": _get_history_column_types(
        "return_id",
        "order_id",
        "customer_id",
        "return_date",
        "return_reason",
        "return_scenario",
        "item_condition",
        "return_status",
        "refund_amount",
    ),
    "risk_scores": _get_history_column_types(
        "score_id", "order_id", "risk_score", "risk_tier", "scored_at", "shap_values"
    ),
}

TABLE_SCHEMAS = SHOP_SCHEMAS | {
    "order_history": ORDER_HISTORY_SCHEMA,
    "order_export": {"line_no": "bigint"}
    | dict.fromkeys(ORDER_HISTORY_SCHEMA, "string"),
    "feature_lists": {
        "model_version": "string",
        "stage": "string",
        "feature": "string",
    },
    "model_scores": {
        "order_id": "string",
        "customer_id": "string",
        "model_version": "string",
        "dataset_split": "string",
        "y_true": "int",
        "probability": "double",
    },
    "events": {
        "event_id": "bigint",
        "ts": TIMESTAMP_TYPE,
        "user_id": "bigint",
        "event_type": "string",
        "value": "double",
        "props": "string",
    },
}

# Inclusive valid range for each numeric column; None means unbounded.
NUMERIC_RANGES = {
    "age": (18, 90),
    "customer_age_days": (0, None),
    "product_rating": (1, 5),
    "avg_delivery_days": (0.1, 30),
    "damage_rate": (0, 1),
    "promo_discount_rate": (0, 1),
    "quantity": (1, None),
    "unit_price": (0.01, None),
    "tier_discount_pct": (0, 1),
    "campaign_discount_pct": (0, 1),
    "total_discount_pct": (0, 1),
    "discount_applied_amount": (0, None),
    "total_amount": (0, None),
    "delivery_time_expected_days": (1, None),
    "delivery_days": (0, None),
    "delay_days": (None, None),
    "is_repurchased_item": (0, 1),
    "order_hour": (0, 23),
    "days_since_last_order": (-1, None),
    "hist_order_count": (0, None),
    "hist_return_rate": (0, 1),
    "refund_amount": (0, None),
    "risk_score": (0, 1),
    "is_returned": (0, 1),
}

NUMERIC_COLUMNS = tuple(NUMERIC_RANGES)
DATE_COLUMNS = tuple(
    name
    for name, dtype in ORDER_HISTORY_SCHEMA.items()
    if dtype in (TIMESTAMP_TYPE, "date")
)
TEXT_COLUMNS = tuple(
    name for name in ORDER_HISTORY_SCHEMA if name not in NUMERIC_COLUMNS + DATE_COLUMNS
)


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


def diff_schemas(actual: Mapping[str, str], expected: Mapping[str, str]) -> list[tuple]:
    """Return ``(column, expected type, actual type)`` for each missing column, extra column or type mismatch."""
    columns = dict.fromkeys([*expected, *actual])
    return [
        (name, expected.get(name), actual.get(name))
        for name in columns
        if expected.get(name) != actual.get(name)
    ]
