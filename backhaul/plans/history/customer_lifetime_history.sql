-- The customer's history over all earlier rows.
SELECT o.order_id, o.customer_id, count(p.order_id) AS prior_orders,
    count(*) FILTER (p.is_returned = 1) AS prior_returns,
    coalesce(prior_returns / nullif(prior_orders, 0), 0) AS prior_return_rate,
    coalesce(floor(epoch(o.order_date - max(p.order_date)) / 86400), -1)::INT AS days_since_prior_order,
    coalesce(bool_or(p.product_id = o.product_id), false)::INT AS bought_before
FROM order_history o
LEFT JOIN order_history p ON p.customer_id = o.customer_id
    AND p.order_date <= o.order_date AND (p.order_date < o.order_date OR p.order_id < o.order_id)
GROUP BY o.order_id, o.customer_id, o.order_date
