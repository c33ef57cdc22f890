-- Frequencies of days to return, days between orders and returns per customer.
WITH measured AS (
    SELECT 'days_to_return' AS measure, floor(epoch(return_date - order_date) / 86400) AS x
    FROM order_history
    WHERE is_returned = 1
    UNION ALL
    SELECT 'days_between_orders',
        floor(epoch(order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date)) / 86400)
    FROM order_history
    UNION ALL
    SELECT 'returns_per_customer', sum(is_returned) FROM order_history GROUP BY customer_id
)
SELECT measure, x::BIGINT AS value, count(*) AS frequency FROM measured WHERE x IS NOT NULL GROUP BY ALL
