-- The status of every column in every model version.
WITH features AS (
    SELECT model_version, feature, bool_or(stage = 'clean') AS in_clean, bool_or(stage = 'engineered') AS in_engineered,
        bool_or(stage = 'used') AS is_used
    FROM feature_lists
    GROUP BY ALL
)
SELECT *, CASE
    WHEN is_used THEN 'used'
    WHEN feature = 'is_returned' THEN 'target'
    WHEN feature IN (
        'return_id', 'return_date', 'return_reason', 'return_scenario', 'item_condition', 'return_status',
        'refund_amount', 'score_id', 'risk_score', 'risk_tier', 'scored_at', 'shap_values', 'delivery_date',
        'delivery_days', 'delay_days') THEN 'leakage'
    WHEN feature IN (
        'order_id', 'customer_id', 'customer_name', 'customer_phone', 'product_id', 'product_name', 'supplier_id',
        'supplier_name', 'supplier_contact', 'courier_id', 'courier_name', 'promo_id', 'promo_name') THEN 'identifier'
    WHEN feature IN ('expected_delivery_date', 'registration_date', 'promo_start_date', 'promo_end_date') THEN 'raw_date'
    WHEN feature = 'dataset_split' THEN 'split_marker'
    WHEN in_engineered AND NOT in_clean THEN 'engineered'
    WHEN in_clean AND NOT in_engineered THEN 'not_carried'
    ELSE 'not_used' END AS status
FROM features
