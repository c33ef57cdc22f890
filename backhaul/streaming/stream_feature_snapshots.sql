-- Each feed order with its lookups, defaults and the customer's strictly earlier history.
WITH feed AS (
    SELECT DISTINCT * FROM shop_orders
), history AS (
    SELECT o.order_id, count(p.order_id) AS orders, coalesce(avg(p.is_returned), 0) AS rate,
        count(*) FILTER (p.order_date >= o.order_date - INTERVAL 90 DAY) AS recent_orders,
        coalesce(avg(p.is_returned) FILTER (p.order_date >= o.order_date - INTERVAL 90 DAY), 0) AS recent_rate
    FROM feed o
    LEFT JOIN order_history p ON p.customer_id = o.customer_id AND p.order_date < o.order_date
    GROUP BY o.order_id
)
SELECT order_id, membership_tier, category, courier_type, promo_type, coalesce(quantity, 1) AS quantity,
    coalesce(total_amount, 0)::DECIMAL(10, 2) AS total_amount,
    coalesce(delivery_time_expected_days, 3) AS delivery_time_expected_days,
    coalesce(order_hour, hour(order_date))::INT AS order_hour, orders AS hist_order_count, rate AS hist_return_rate,
    recent_orders AS hist_order_count_90d, recent_rate AS hist_return_rate_90d
FROM feed JOIN history USING (order_id)
LEFT JOIN shop_customers USING (customer_id) LEFT JOIN shop_products USING (product_id)
LEFT JOIN couriers USING (courier_id) LEFT JOIN promotions USING (promo_id)
