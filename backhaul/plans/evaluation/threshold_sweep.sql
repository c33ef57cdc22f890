-- Every score tried at every threshold.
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
)
SELECT * FROM sweep
