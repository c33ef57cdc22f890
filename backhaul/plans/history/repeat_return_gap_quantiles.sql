-- Percentiles of the days between consecutive returned orders.
WITH gaps AS (
    SELECT floor(epoch(order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date)) / 86400) AS gap
    FROM order_history
    WHERE is_returned = 1
)
SELECT count(*) AS gap_count, quantile_cont(gap, 0.5) AS p50, quantile_cont(gap, 0.75) AS p75,
    quantile_cont(gap, 0.8) AS p80, quantile_cont(gap, 0.9) AS p90
FROM gaps
WHERE gap > 0
