"""Row-level order features, defined as SQL expressions over the wide order table.

``ORDER_FEATURES`` holds the main model's definitions. Other model versions override the few that they define
differently. Fitted cutoffs are passed in so that scoring can reuse the training values.
"""

from backhaul.functions.dates import elapsed_days
from backhaul.functions.numbers import Bins, log_amount, ratio_or_zero
from backhaul.functions.rules import ORDER_TIME_FLAGS
from backhaul.functions.sql import case_when, flag, literal
from backhaul.functions.text import contains_any, or_unknown

AGE_DECADES = Bins({"<20": 20, "20-30": 30, "30-40": 40, "40-50": 50, ">50": 120})
AGE_STAGES = Bins(
    {"under_25": 25, "25_34": 35, "35_44": 45, "45_54": 55, "55_plus": 120}
)
AGE_RANGES = Bins(
    {"<=25": 25, "26-35": 35, "36-45": 45, "46-55": 55, "56+": 120},
    includes_start=False,
)

# Maps each feature cross to its two input columns.
FEATURE_CROSSES = {
    "category_payment": ("category", "payment_method"),
    "category_channel": ("category", "channel_type"),
    "province_payment": ("province", "payment_method"),
    "tier_payment": ("membership_tier", "payment_method"),
    "gender_province": ("gender", "province"),
    "brand_channel": ("brand", "channel_type"),
    "courier_province": ("courier_name", "province"),
    "category_province": ("category", "province"),
}

# Substrings of the payment method name that identify each payment type.
PAYMENT_KEYWORDS = {
    "is_cod": ("cod", "cash"),
    "is_bank_transfer": ("bank", "transfer"),
    "is_credit_card": ("credit", "card"),
}

_TENURE_DAYS = elapsed_days("registration_date", "order_date")
_WEEKDAY = "weekday(date(order_date))"

ORDER_FEATURES = {
    "customer_tenure_months": f"greatest({_TENURE_DAYS} / 30, 0D)",
    "order_month": "coalesce(month(order_date), 0)",
    "order_dayofweek": f"coalesce({_WEEKDAY}, 0)",
    "is_weekend": flag(f"{_WEEKDAY} >= 5"),
    "age_group": AGE_DECADES.label("coalesce(age, 0)"),
    "is_bank_transfer": flag("payment_method = 'Bank_Transfer'"),
    "is_credit_card": flag("payment_method = 'Credit_Card'"),
    "is_high_discount": flag("total_discount_pct >= 0.15"),
    "low_rating_alert": flag("product_rating < 4"),
    "discount_amount_ratio": ratio_or_zero(
        "discount_applied_amount", "double(unit_price) * coalesce(quantity, 1)"
    ),
    "amount_per_item": "coalesce(double(total_amount), 0) / IF(quantity != 0, quantity, 1)",
    "log_unit_price": log_amount("unit_price"),
    "log_total_amount": log_amount("total_amount"),
    "logistics_risk": "IF(is_fragile, coalesce(damage_rate, 0), 0)",
    **ORDER_TIME_FLAGS,
    **{
        name: f"concat({or_unknown(a)}, '_', {or_unknown(b)})"
        for name, (a, b) in FEATURE_CROSSES.items()
    },
}

# Early model versions allow negative tenure and only flag discounts above 20% as high.
EARLY_FEATURES = ORDER_FEATURES | {
    "customer_tenure_months": f"coalesce({_TENURE_DAYS} / 30, 0D)",
    "is_high_discount": flag("total_discount_pct > 0.20"),
    "promo_discount_pct": "total_discount_pct",
}

MULTI_KEY_FEATURES = EARLY_FEATURES | {
    "age_group": AGE_RANGES.label("age"),
    "age_payment": f"concat({or_unknown(AGE_RANGES.label('age'))}, '_', {or_unknown('payment_method')})",
}

ROW_EXCLUSIVE_FEATURES = ORDER_FEATURES | {
    "customer_tenure_months": f"greatest({_TENURE_DAYS} / 30.44D, 0D)",
    "order_month": "month(order_date)",
    "order_dayofweek": _WEEKDAY,
    "age_group": AGE_STAGES.label("age"),
    "is_high_discount": flag("total_discount_pct >= 0.20"),
    "low_rating_alert": flag("product_rating < 3.5"),
    "discount_amount_ratio": ratio_or_zero(
        "discount_applied_amount", "double(unit_price) * quantity"
    ),
    "amount_per_item": ratio_or_zero("total_amount", "quantity"),
    **{
        name: flag(contains_any("lower(payment_method)", keywords))
        for name, keywords in PAYMENT_KEYWORDS.items()
    },
    **{
        name: f"concat(coalesce({a}, ''), '__', coalesce({b}, ''))"
        for name, (a, b) in FEATURE_CROSSES.items()
    },
}

# The warehouse uses calendar days, weeks starting on Sunday and left-closed age bins.
WAREHOUSE_FEATURES = ROW_EXCLUSIVE_FEATURES | {
    "customer_tenure_months": "greatest(datediff(date(order_date), registration_date) / 30.44D, 0D)",
    "order_dayofweek": "dayofweek(date(order_date)) - 1",
    "age_group": case_when(
        {label: f"age < {edge}" for label, edge in AGE_STAGES.upper_edges.items()},
        "55_plus",
    ),
}


def any_cutoff_flag(**cutoffs: float | None) -> str:
    """Return an expression that is 1 if any named column is at or above its cutoff, otherwise 0."""
    return flag(
        " OR ".join(
            f"double({column}) >= {literal(cutoff)}"
            for column, cutoff in cutoffs.items()
        )
    )
