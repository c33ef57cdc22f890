-- Feature counts and leaking inputs per model version.
WITH features AS (
    SELECT model_version, feature, bool_or(stage = 'clean') AS in_clean, bool_or(stage = 'engineered') AS in_engineered,
        bool_or(stage = 'used') AS is_used
    FROM feature_lists
    GROUP BY ALL
), sourced AS (
    SELECT *, is_used OR EXISTS (
        SELECT 1 FROM features u
        WHERE u.model_version = f.model_version AND u.is_used AND starts_with(u.feature, f.feature || '_')) AS feeds
    FROM features f
)
SELECT model_version, count(*) FILTER (in_engineered) AS engineered_count, count(*) FILTER (is_used) AS used_count,
    count(*) FILTER (in_engineered AND NOT in_clean) AS created_count,
    count(*) FILTER (in_engineered AND in_clean) AS retained_count,
    count(*) FILTER (in_engineered AND NOT is_used) AS dropped_count,
    count(*) FILTER (in_clean AND feeds) AS source_used_count,
    count(*) FILTER (is_used AND regexp_matches(feature, '_(30|60|90|180|365)d')) AS rolling_count,
    coalesce(list(feature ORDER BY feature) FILTER (is_used AND feature IN (
        'return_id', 'return_date', 'return_reason', 'return_scenario', 'item_condition', 'return_status',
        'refund_amount', 'score_id', 'risk_score', 'risk_tier', 'scored_at', 'shap_values')), []) AS leakage_used,
    coalesce(list(feature ORDER BY feature) FILTER (is_used AND feature IN (
        'delivery_date', 'delivery_days', 'delay_days')), []) AS post_delivery_used,
    if(len(leakage_used) + len(post_delivery_used) = 0, 'complete', 'needs_review') AS status
FROM sourced
GROUP BY model_version
