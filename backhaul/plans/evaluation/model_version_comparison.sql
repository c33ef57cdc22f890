-- Model versions rated and ranked on their test rows.
WITH measured AS (
    SELECT model_version, count(*) AS test_rows,
        count(*) FILTER (probability >= 0.5 AND y_true = 1) AS tp,
        count(*) FILTER (probability >= 0.5 AND y_true = 0) AS fp,
        count(*) FILTER (y_true = 1) - tp AS fn, count(*) FILTER (y_true = 0) - fp AS tn,
        (tp + tn) / count(*) AS accuracy, coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
        coalesce(tp / nullif(tp + fn, 0), 0) AS recall, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
        150 * fn + 50 * fp AS cost, 0.45 * accuracy + 0.30 * f1 + 0.20 * recall - cost / 500000 AS performance_score
    FROM model_scores
    WHERE dataset_split = 'test'
    GROUP BY model_version
)
SELECT model_version, test_rows, accuracy, recall, f1, cost, 1000 * cost / test_rows AS cost_per_1000,
    CASE WHEN accuracy >= 0.80 AND f1 >= 0.60 AND recall >= 0.60 AND cost <= 20000 THEN 'A'
        WHEN accuracy >= 0.68 AND f1 >= 0.52 AND recall >= 0.60 AND cost <= 28000 THEN 'B+'
        WHEN accuracy >= 0.65 AND f1 >= 0.48 AND recall >= 0.55 THEN 'B'
        WHEN accuracy >= 0.60 AND f1 >= 0.42 THEN 'C' ELSE 'D' END AS rating,
    performance_score,
    row_number() OVER (ORDER BY performance_score DESC, accuracy DESC, model_version)::INT AS model_rank
FROM measured
