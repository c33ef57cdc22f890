-- Test outcomes at the thresholds that three policies pick on validation rows.
WITH sweep AS (
    SELECT model_version, dataset_split, threshold_pct,
        count(*) FILTER (probability >= threshold_pct / 100 AND y_true = 1) AS tp,
        count(*) FILTER (probability >= threshold_pct / 100 AND y_true = 0) AS fp,
        count(*) FILTER (y_true = 1) - tp AS fn, count(*) FILTER (y_true = 0) - fp AS tn,
        (tp + tn) / count(*) AS accuracy, coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
        coalesce(tp / nullif(tp + fn, 0), 0) AS recall, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
        150 * fn + 50 * fp AS cost
    FROM (SELECT *, unnest(range(1, 100))::INT AS threshold_pct FROM model_scores)
    GROUP BY model_version, dataset_split, threshold_pct
), picks AS (
    SELECT model_version,
        first(threshold_pct ORDER BY
            round(0.40 * accuracy + 0.25 * f1 + 0.15 * recall + 0.10 * greatest(0, 1 - cost / 50000), 13) DESC,
            threshold_pct) AS balanced,
        coalesce(
            first(threshold_pct ORDER BY round(accuracy + 0.05 * f1, 13) DESC, threshold_pct)
                FILTER (threshold_pct BETWEEN 20 AND 85 AND recall >= 0.40),
            first(threshold_pct ORDER BY recall DESC, threshold_pct) FILTER (threshold_pct BETWEEN 20 AND 85)
        ) AS recall_floor,
        first(threshold_pct ORDER BY accuracy DESC, f1 DESC, recall DESC, threshold_pct)
            FILTER (threshold_pct BETWEEN 20 AND 81) AS accuracy_first
    FROM sweep
    WHERE dataset_split = 'validation'
    GROUP BY model_version
)
SELECT model_version, policy, threshold_pct, tp, fp, fn, tn, cost
FROM picks UNPIVOT (threshold_pct FOR policy IN (balanced, recall_floor, accuracy_first))
JOIN sweep USING (model_version, threshold_pct)
WHERE dataset_split = 'test'
