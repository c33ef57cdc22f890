"""Feature sets for each model version and experiment."""

from backhaul.features.history import PRIOR_GROUPINGS, prior_columns, window_columns


def _combine(*groups, without=()) -> tuple[str, ...]:
    return tuple(
        name
        for name in dict.fromkeys(name for group in groups for name in group)
        if name not in without
    )


# Order table columns available at order time.
CUSTOMER = (
    "gender",
    "age",
    "membership_tier",
    "preferred_channel",
    "province",
    "customer_age_days",
)
PRODUCT = ("category", "brand", "is_fragile", "product_rating")
COURIER = ("courier_type", "avg_delivery_days", "damage_rate", "coverage_region")
PROMOTION = ("promo_type", "promo_discount_rate")
SALE = (
    "channel_type",
    "payment_method",
    "quantity",
    "unit_price",
    "tier_discount_pct",
    "campaign_discount_pct",
    "total_discount_pct",
    "discount_applied_amount",
    "total_amount",
    "delivery_time_expected_days",
    "order_hour",
)
STORED_COUNTERS = (
    "is_repurchased_item",
    "days_since_last_order",
    "hist_order_count",
    "hist_return_rate",
)

# Not available at order time: use in experiments only, never for scoring.
DELIVERY = ("delivery_days", "delay_days")
OUTCOME = (
    "return_id",
    "return_reason",
    "return_scenario",
    "item_condition",
    "return_status",
    "refund_amount",
    "risk_score",
    "risk_tier",
)

CALENDAR = ("customer_tenure_months", "order_month", "order_dayofweek", "is_weekend")
ALERTS = ("is_cod", "is_high_discount", "low_rating_alert")
LOG_AMOUNTS = ("log_unit_price", "log_total_amount")
CORE_FEATURE_CROSSES = ("category_payment", "category_channel", "province_payment")
PATTERNS = (
    "is_peak_hour",
    "is_fashion_tv",
    "is_remote_area",
    "is_long_distance_cod",
    "is_low_commitment",
)

PLAIN = _combine(CUSTOMER, PRODUCT, COURIER, PROMOTION, SALE, STORED_COUNTERS, CALENDAR)

# Base columns for the compact feature sets.
CORE = _combine(
    STORED_COUNTERS,
    (
        "category",
        "brand",
        "province",
        "payment_method",
        "channel_type",
        "product_rating",
        "total_amount",
        "total_discount_pct",
        "delivery_time_expected_days",
        "order_hour",
    ),
    ALERTS,
)

# The main model's 71 features; the row-exclusive and warehouse tables have the same columns.
MAIN = _combine(
    PLAIN,
    (
        "discount_amount_ratio",
        "amount_per_item",
        "log_total_amount",
        "high_value_order",
        "days_since_last_return",
        "age_group",
        "is_bank_transfer",
        "is_credit_card",
        "logistics_risk",
    ),
    ALERTS,
    CORE_FEATURE_CROSSES,
    ["tier_payment"],
    window_columns(),
)

# The target-encoded version, with and without rolling windows and delivery times.
SAFE = _combine(
    PLAIN,
    ("age_group", "logistics_risk"),
    without=("preferred_channel", "is_fragile", "coverage_region"),
)
SAFE_ROLLING = _combine(
    SAFE, window_columns(), ["discount_amount_ratio"], CORE_FEATURE_CROSSES
)
FULL = _combine(SAFE, DELIVERY)
FULL_ROLLING = _combine(SAFE_ROLLING, DELIVERY)
SAFE_COMPACT = _combine(CORE, ("customer_age_days", "age", "logistics_risk"))

# The baseline (first) model version.
BASELINE_WINDOW_DAYS = (30, 60, 180)
BASELINE_HISTORY = _combine(
    (
        "total_orders_before",
        "total_returns_before",
        "customer_return_ratio",
        "days_since_last_return",
    ),
    [
        f"hist_{metric}_{days}d"
        for days in BASELINE_WINDOW_DAYS
        for metric in ("order_count", "spend_sum", "return_rate")
    ],
    ("is_first_order", "is_high_risk_customer"),
)
BASELINE_BUSINESS = _combine(
    (
        "channel_type",
        "payment_method",
        "membership_tier",
        "province",
        "category",
        "product_rating",
        "unit_price",
        "promo_discount_pct",
        "total_amount",
        "delivery_time_expected_days",
        "return_rate_by_category",
    ),
    LOG_AMOUNTS,
    ALERTS,
    PATTERNS,
    ["is_impulse_buy", "gender_province"],
    CORE_FEATURE_CROSSES,
)
BASELINE = _combine(
    BASELINE_BUSINESS,
    (
        "order_hour",
        "order_dayofweek",
        "is_weekend",
        "quantity",
        "is_fragile",
        "age",
        "customer_age_days",
        "is_repurchased_item",
        "days_since_last_order",
    ),
    BASELINE_HISTORY,
)
_BASELINE_REDUCED = _combine(
    CORE,
    (
        "customer_age_days",
        "age",
        "promo_discount_pct",
        "return_rate_by_category",
        "category_payment",
        "category_channel",
    ),
)
EXPERIMENTS = {
    "plain": PLAIN,
    "engineered_full": BASELINE,
    "history_focus": _combine(
        STORED_COUNTERS, ("customer_age_days", "age"), BASELINE_HISTORY
    ),
    "business_interactions": _combine(BASELINE_BUSINESS, ["brand"]),
    "safe_reduced": _BASELINE_REDUCED,
    "compact": _combine(
        _BASELINE_REDUCED, without=("channel_type", "age", "promo_discount_pct")
    ),
}

# Model versions that use prior return rates across multiple groupings.
BEHAVIOR = (
    "cust_avg_discount_before",
    "cust_avg_quantity_before",
    "cust_category_orders_before",
    "cust_category_return_rate_pti",
    "is_high_risk_customer_pti",
)
MULTI_KEY = _combine(
    PLAIN,
    ("age_group", "discount_amount_ratio", "is_bracketing", "is_first_order"),
    LOG_AMOUNTS,
    ALERTS,
    PATTERNS,
    CORE_FEATURE_CROSSES,
    ("brand_channel", "courier_province", "category_province", "age_payment"),
    BEHAVIOR,
    prior_columns(PRIOR_GROUPINGS),
)
MULTI_KEY_COMPACT = _combine(
    CORE,
    (
        "log_total_amount",
        "is_fashion_tv",
        "is_bracketing",
        "is_low_commitment",
        "cust_orders_before",
        "cust_returns_before",
    ),
    [
        f"{prefix}_return_rate_pti"
        for prefix in (
            "cust",
            "cust_category",
            "sku",
            "brand",
            "cat",
            "pay",
            "channel",
            "cat_pay",
            "cat_channel",
        )
    ],
)
CUSTOMER_WINDOW_DAYS = (7, 30, 60, 90, 180, 365)
CUSTOMER_WINDOWS = window_columns(CUSTOMER_WINDOW_DAYS, "cust")

REBALANCED_GROUPINGS = ("cust", "cat", "brand", "province", "pay", "channel", "courier")
REBALANCED = _combine(
    PLAIN,
    ("age_group", "discount_amount_ratio"),
    LOG_AMOUNTS,
    ALERTS,
    CORE_FEATURE_CROSSES,
    [
        name
        for name in prior_columns(REBALANCED_GROUPINGS)
        if not name.endswith("avg_amount_before")
    ],
)
