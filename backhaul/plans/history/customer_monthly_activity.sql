-- Every month of each customer's span with its orders and returns.
WITH orders AS (
    SELECT customer_id, is_returned, date_trunc('month', order_date)::DATE AS order_month FROM order_history
), spans AS (
    SELECT customer_id,
        unnest(generate_series(min(order_month), max(order_month), INTERVAL 1 MONTH))::DATE AS order_month
    FROM orders
    GROUP BY customer_id
)
SELECT customer_id, order_month, count(is_returned) AS order_count, count(*) FILTER (is_returned = 1) AS return_count
FROM spans LEFT JOIN orders USING (customer_id, order_month)
GROUP BY ALL
