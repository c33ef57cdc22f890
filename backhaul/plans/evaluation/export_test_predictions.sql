-- Test predictions with their outcome at 0.5 and at the cheapest validation threshold.
WITH cheapest AS (
    SELECT model_version, k
    FROM (SELECT *, unnest(range(1, 100))::INT AS k FROM model_scores WHERE dataset_split = 'validation')
    GROUP BY model_version, k
    QUALIFY row_number() OVER (
        PARTITION BY model_version ORDER BY sum(if(probability >= k / 100, 50 * (1 - y_true), 150 * y_true)), k) = 1
), test AS (
    SELECT *, ['TN_normal_correct', 'FN_missed_return', 'FP_false_alarm', 'TP_return_correct'] AS outcomes
    FROM model_scores
    WHERE dataset_split = 'test'
)
SELECT model_version, order_id, y_true, probability, coalesce(k, 50) AS cost_threshold_pct,
    outcomes[1 + y_true + 2 * (probability >= 0.5)::INT] AS result_default,
    outcomes[1 + y_true + 2 * (probability >= cost_threshold_pct / 100)::INT] AS result_optimal,
    row_number() OVER (PARTITION BY model_version ORDER BY probability DESC, order_id) = 1 AS is_riskiest,
    category AS feature_category, payment_method AS feature_payment_method, total_amount AS feature_total_amount
FROM test LEFT JOIN cheapest USING (model_version) LEFT JOIN order_history USING (order_id)
