-- Correlation, order by order, of a grouping's return rate with the label.
WITH pairs AS (
    SELECT 'category' AS feature, category AS a, '' AS b, is_returned AS y FROM order_history
    UNION ALL SELECT 'payment', payment_method, '', is_returned FROM order_history
    UNION ALL SELECT 'channel', channel_type, '', is_returned FROM order_history
    UNION ALL SELECT 'province', province, '', is_returned FROM order_history
    UNION ALL SELECT 'gender', gender, '', is_returned FROM order_history
    UNION ALL SELECT 'category_payment', category, payment_method, is_returned FROM order_history
    UNION ALL SELECT 'category_channel', category, channel_type, is_returned FROM order_history
    UNION ALL SELECT 'province_payment', province, payment_method, is_returned FROM order_history
    UNION ALL SELECT 'gender_province', gender, province, is_returned FROM order_history
), rated AS (
    SELECT feature, y, sum(y) OVER cell / count(*) OVER cell AS rate
    FROM pairs
    WHERE a IS NOT NULL AND b IS NOT NULL
    WINDOW cell AS (PARTITION BY feature, a, b)
), ranked AS (
    SELECT *,
        rank() OVER (PARTITION BY feature ORDER BY rate) + (count(*) OVER (PARTITION BY feature, rate) - 1) / 2 AS rate_rank,
        rank() OVER (PARTITION BY feature ORDER BY y) + (count(*) OVER (PARTITION BY feature, y) - 1) / 2 AS y_rank
    FROM rated
)
SELECT feature, count(*) AS order_count, nullif(corr(rate, y), 'NaN') AS pearson,
    nullif(corr(rate_rank, y_rank), 'NaN') AS spearman
FROM ranked
GROUP BY feature
