-- The stored score's quality per month, with AUC from all returned-kept pairs.
WITH scores AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month, is_returned AS y_true, risk_score AS probability
    FROM order_history
    WHERE order_date IS NOT NULL AND risk_score IS NOT NULL
), months AS (
    SELECT order_month, count(*) AS scored_orders, avg(y_true) AS return_rate, avg(probability) AS mean_score,
        count(*) FILTER (probability >= 0.5 AND y_true = 1) AS tp,
        count(*) FILTER (probability >= 0.5 AND y_true = 0) AS fp,
        count(*) FILTER (y_true = 1) - tp AS fn, count(*) FILTER (y_true = 0) - fp AS tn,
        (tp + tn) / count(*) AS accuracy, coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
        coalesce(tp / nullif(tp + fn, 0), 0) AS recall, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
    FROM scores
    GROUP BY order_month
), pairs AS (
    SELECT order_month, avg((sign(r.probability - k.probability) + 1) / 2) AS auc
    FROM scores r JOIN scores k USING (order_month)
    WHERE r.y_true = 1 AND k.y_true = 0
    GROUP BY order_month
)
SELECT order_month, scored_orders, return_rate, mean_score, accuracy, precision, recall, f1,
    500 * fn + 50 * fp AS cost, auc
FROM months LEFT JOIN pairs USING (order_month)
