-- Stored counters against those recomputed from earlier rows.
SELECT o.order_id, o.customer_id, count(p.order_id) AS prior_orders,
    count(*) FILTER (p.is_returned = 1) AS prior_returns, coalesce(avg(p.is_returned), 0) AS expected_rate,
    (prior_returns + o.is_returned) / (prior_orders + 1) AS running_rate,
    o.hist_order_count = prior_orders AS count_match,
    abs(o.hist_return_rate - expected_rate) <= 0.0001 + 0.00001 * expected_rate AS rate_match,
    prior_returns || '/' || prior_orders AS formula
FROM order_history o
LEFT JOIN order_history p ON p.customer_id = o.customer_id
    AND p.order_date <= o.order_date AND (p.order_date < o.order_date OR p.order_id < o.order_id)
WHERE o.order_date IS NOT NULL
GROUP BY o.order_id, o.customer_id, o.is_returned, o.hist_order_count, o.hist_return_rate
