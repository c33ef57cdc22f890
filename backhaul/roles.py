"""Order column roles, including the columns that must be excluded from model inputs."""

LABEL = "is_returned"
SPLIT = "dataset_split"
DEFAULT_SEED = 42

# Columns that identify a row of a feature table.
ROW_IDS = ("order_id", "customer_id", "order_date")

# Columns populated by a return or by the legacy scorer. They leak the label.
OUTCOME_COLUMNS = (
    "return_id",
    "return_date",
    "return_reason",
    "return_scenario",
    "item_condition",
    "return_status",
    "refund_amount",
    "score_id",
    "risk_score",
    "risk_tier",
    "scored_at",
    "shap_values",
)

# Columns available only after delivery.
POST_DELIVERY_COLUMNS = ("delivery_date", "delivery_days", "delay_days")

LEAKAGE_COLUMNS = OUTCOME_COLUMNS + POST_DELIVERY_COLUMNS

# IDs, names and contact details: needed for joins and audits, but a model would overfit to them.
IDENTIFIER_COLUMNS = (
    "order_id",
    "customer_id",
    "customer_name",
    "customer_phone",
    "product_id",
    "product_name",
    "supplier_id",
    "supplier_name",
    "supplier_contact",
    "courier_id",
    "courier_name",
    "promo_id",
    "promo_name",
)

# Dates used only to derive features, never as direct model inputs.
RAW_DATE_COLUMNS = (
    "expected_delivery_date",
    "registration_date",
    "promo_start_date",
    "promo_end_date",
)

# Lengths of the customer history windows, in days.
WINDOW_DAYS = (30, 60, 90, 180, 365)


def unsafe_inputs(columns) -> list[str]:
    """Return the names in ``columns`` that a model scoring at order time must not use."""
    excluded = {
        LABEL,
        SPLIT,
        "order_date",
        *LEAKAGE_COLUMNS,
        *IDENTIFIER_COLUMNS,
        *RAW_DATE_COLUMNS,
    }
    return [name for name in columns if name in excluded]
