-- Every month and week of each customer's span, generated and matched with their orders.
WITH orders AS (
    SELECT customer_id, is_returned, 'month' AS grain, date_trunc('month', order_date)::TIMESTAMP AS starts
    FROM order_history
    UNION ALL
    SELECT customer_id, is_returned, 'week', date_trunc('week', order_date)::TIMESTAMP FROM order_history
), spans AS (
    SELECT grain, customer_id, unnest(generate_series(min(starts), max(starts), ('1 ' || grain)::INTERVAL)) AS starts
    FROM orders
    GROUP BY grain, customer_id
), periods AS (
    SELECT grain, max(is_returned) AS returned
    FROM spans LEFT JOIN orders USING (grain, customer_id, starts)
    GROUP BY grain, customer_id, starts
)
SELECT grain, count(*) AS customer_periods, count(returned) AS active_periods,
    count(*) FILTER (returned = 1) AS return_periods, 100 * active_periods / customer_periods AS active_pct,
    100 * return_periods / customer_periods AS return_pct
FROM periods
GROUP BY grain
