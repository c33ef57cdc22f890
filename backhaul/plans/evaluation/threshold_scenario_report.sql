-- Test outcomes at the thresholds that six scenarios pick on validation rows.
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
    SELECT model_version, 50 AS "default", first(threshold_pct ORDER BY cost, threshold_pct) AS lowest_cost,
        first(threshold_pct ORDER BY f1 DESC, threshold_pct) AS best_f1,
        first(threshold_pct ORDER BY tp + tn DESC, threshold_pct) AS highest_accuracy,
        first(threshold_pct ORDER BY abs(20 * (tp + tn) - 80 * (fp + fn)), threshold_pct) AS accuracy_80,
        first(threshold_pct ORDER BY abs(15 * (tp + tn) - 85 * (fp + fn)), threshold_pct) AS accuracy_85
    FROM sweep
    WHERE dataset_split = 'validation'
    GROUP BY model_version
)
SELECT model_version, scenario, threshold_pct, tp, fp, fn, tn, cost, accuracy, precision, recall, f1
FROM picks UNPIVOT (threshold_pct FOR scenario IN (COLUMNS(* EXCLUDE (model_version))))
JOIN sweep USING (model_version, threshold_pct)
WHERE dataset_split = 'test'
