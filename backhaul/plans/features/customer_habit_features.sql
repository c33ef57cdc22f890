-- The customer's habits over all earlier rows.
SELECT o.order_id,
    coalesce(sum(p.total_discount_pct)::DOUBLE / count(p.order_id), 0) AS cust_avg_discount_before,
    coalesce(sum(p.quantity) / count(p.order_id), 0) AS cust_avg_quantity_before,
    count(*) FILTER (p.category = o.category) AS cust_category_orders_before,
    coalesce(avg(p.is_returned) FILTER (p.category = o.category), 0) AS cust_category_return_rate_pti,
    coalesce(5 * sum(p.is_returned) > count(p.order_id), false)::INT AS is_high_risk_customer_pti
FROM order_history o
LEFT JOIN order_history p ON p.customer_id = o.customer_id
    AND p.order_date <= o.order_date AND (p.order_date < o.order_date OR p.order_id < o.order_id)
GROUP BY o.order_id
