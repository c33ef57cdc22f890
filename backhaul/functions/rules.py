"""Business rules for high-risk purchase patterns and the additive risk signal."""

from backhaul.functions.sql import flag, is_in, literal, recode

DELIVERY_GAP = "try_subtract(delivery_days, delivery_time_expected_days)"

# Provinces far from the warehouse.
DISTANT_PROVINCES = ("Chiang Mai", "Phuket", "Songkhla")

_FASHION = "category = 'Fashion'"
_CASH = "payment_method = 'COD'"
_LATE = f"{DELIVERY_GAP} > 0"
_REMOTE = "province = 'Remote_Area'"
_DISTANT = is_in("province", DISTANT_PROVINCES)
_PEAK_HOUR = (
    "(channel_type = 'TV_Show' AND order_hour BETWEEN 8 AND 10"
    " OR channel_type = 'TikTok' AND order_hour BETWEEN 21 AND 23)"
)
_IMPULSE = f"{_FASHION} AND {_PEAK_HOUR}"
_LOW_COMMITMENT = f"{_CASH} AND total_discount_pct > 0.2"
_HIGH_FRICTION = f"{_LATE} AND ({_DISTANT} OR {_REMOTE})"

# Flags available at order time.
ORDER_TIME_FLAGS = {
    "is_peak_hour": flag(_PEAK_HOUR),
    "is_fashion_tv": flag(f"{_FASHION} AND channel_type = 'TV_Show'"),
    "is_bracketing": flag(f"{_FASHION} AND quantity > 1"),
    "is_impulse_buy": flag(_IMPULSE),
    "is_cod": flag(_CASH),
    "is_low_commitment": flag(_LOW_COMMITMENT),
    "is_remote_area": flag(_REMOTE),
    "is_long_distance_cod": flag(f"{_CASH} AND {_DISTANT}"),
}

# Flags that depend on the actual delivery time. For reporting only; never use them as model features.
DELIVERY_FLAGS = {
    "is_high_friction": flag(_HIGH_FRICTION),
    "is_perfect_storm": flag(f"{_IMPULSE} AND {_HIGH_FRICTION} AND {_LOW_COMMITMENT}"),
    "is_late_fashion_cod": flag(f"{_FASHION} AND {_CASH} AND {_LATE}"),
}

# Contribution of each categorical value to the risk signal.
CODE_WEIGHTS = {
    "category": {
        "Fashion": 0.75,
        "Electronics": 0.6,
        "Home_Appliance": 0.35,
        "Cosmetics": 0.25,
        "Supplement": -0.15,
    },
    "province": {
        "Remote_Area": 0.95,
        "Phuket": 0.25,
        "Songkhla": 0.25,
        "Bangkok": -0.2,
    },
    "channel_type": {
        "TikTok": 0.4,
        "Shopee": 0.22,
        "TV_Show": 0.05,
        "Mobile_App": -0.08,
    },
    "membership_tier": {
        "Bronze": 0.35,
        "Silver": 0.12,
        "Gold": -0.1,
        "Platinum": -0.24,
    },
}

# Numeric factors of the risk signal: name -> (weight, SQL expression).
SIGNAL_FACTORS = {
    "history": (5.25, "coalesce(hist_return_rate, 0)"),
    "order_count": (0.085, "least(coalesce(hist_order_count, 0), 18)"),
    "payment_cod": (1.1, flag(_CASH)),
    "discount": (1.2, flag("total_discount_pct >= 0.15")),
    "fragile": (0.8, flag("is_fragile")),
    "damage": (13.5, "coalesce(damage_rate, 0)"),
    "eco_courier": (0.65, flag("courier_type = 'Eco'")),
    "recent_order": (0.48, flag("days_since_last_order BETWEEN 0 AND 7")),
    "repurchase": (-0.55, "coalesce(is_repurchased_item, 0)"),
    "rating": (0.92, "greatest(0, 4.6 - coalesce(product_rating, 4.3))"),
    "amount": (0.65, "(amount_rank - 0.5)"),
}


def _weighted(factor: str) -> str:
    weight, expression = SIGNAL_FACTORS[factor]
    return f"{literal(weight)} * {expression}"


def label_free_signal() -> str:
    """Build the part of the risk signal that is independent of return history."""
    terms = [_weighted(factor) for factor in SIGNAL_FACTORS if factor != "history"]
    return " + ".join(
        terms
        + [recode(column, weights, 0.0) for column, weights in CODE_WEIGHTS.items()]
    )


def risk_signal(label_free_col: str | None = None) -> str:
    """Build the additive risk signal, rounded to nine decimal places.

    ``label_free_col`` optionally names a column with the precomputed ``label_free_signal``.
    """
    return f"round({_weighted('history')} + {label_free_col or label_free_signal()}, 9)"
