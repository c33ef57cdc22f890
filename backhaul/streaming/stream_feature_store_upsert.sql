-- Customer totals once the whole feed has replaced and extended the history.
WITH orders AS (
    SELECT DISTINCT * FROM shop_orders
    UNION ALL BY NAME
    SELECT * FROM order_history WHERE order_id NOT IN (SELECT order_id FROM shop_orders)
)
SELECT customer_id, count(*) AS order_count, count(*) FILTER (is_returned = 1) AS return_count,
    return_count / order_count AS return_rate, coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS spend_sum,
    count(DISTINCT product_id) AS product_count, max(order_date) AS last_order_date
FROM orders
GROUP BY customer_id
