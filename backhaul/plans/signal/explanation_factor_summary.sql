-- Factor weights per risk tier, from the explanations that are valid JSON objects.
WITH scores AS (
    SELECT DISTINCT score_id, coalesce(risk_tier, 'Not_Scored') AS risk_tier,
        TRY_CAST(replace(shap_values, '''', '"') AS JSON) AS explanation
    FROM risk_scores
), weights AS (
    SELECT risk_tier, unnest(map_entries(TRY_CAST(explanation AS MAP(TEXT, DOUBLE))), recursive := true)
    FROM scores
    WHERE json_type(explanation) = 'OBJECT'
)
SELECT risk_tier, key AS factor, count(*) AS weight_count, avg(abs(value)) AS mean_abs_weight,
    min(value) AS min_weight, max(value) AS max_weight
FROM weights
WHERE value IS NOT NULL
GROUP BY ALL
