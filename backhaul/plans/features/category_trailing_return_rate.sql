-- The category's return rate over the 90 days that end at its previous order.
WITH sequenced AS (
    SELECT *, lag(order_date) OVER (PARTITION BY category ORDER BY order_date NULLS FIRST, order_id) AS previous
    FROM order_history
), windows AS (
    SELECT o.order_id, count(*) AS orders, avg(p.is_returned) AS rate
    FROM sequenced o
    JOIN order_history p ON p.category = o.category AND p.order_date > o.previous - INTERVAL 90 DAY
        AND p.order_date <= o.order_date AND (p.order_date < o.order_date OR p.order_id < o.order_id)
    GROUP BY o.order_id
)
SELECT order_id, category, coalesce(orders, 0) AS window_orders,
    coalesce(rate, avg(is_returned) OVER ()) AS return_rate_by_category
FROM order_history LEFT JOIN windows USING (order_id)
