-- Used features per model version and business theme.
WITH used AS (
    SELECT DISTINCT model_version, feature, lower(feature) AS name FROM feature_lists WHERE stage = 'used'
)
SELECT model_version, CASE
    WHEN regexp_matches(name, 'hist_|cust_|days_since_last|return_ratio|orders_before|returns_before')
        THEN 'customer_history'
    WHEN regexp_matches(name, 'category|brand|product|fragile|rating') THEN 'category_product'
    WHEN regexp_matches(name, 'payment|channel|cod') THEN 'payment_channel'
    WHEN regexp_matches(name, 'promo|discount|campaign') THEN 'promotion_discount'
    WHEN regexp_matches(name, 'courier|delivery|delay|damage|logistics') THEN 'logistics'
    WHEN regexp_matches(name, 'province|gender|age|membership|tenure') THEN 'location_profile'
    WHEN regexp_matches(name, 'hour|month|dayofweek|weekend|date') THEN 'time'
    WHEN regexp_matches(name, 'price|amount|quantity|spend') THEN 'amount_price'
    WHEN regexp_matches(name, 'return|refund|risk|shap|score') THEN 'target_or_return'
    ELSE 'other' END AS feature_group,
    count(*) AS feature_count, list(feature ORDER BY feature)[:5] AS examples
FROM used
GROUP BY ALL
