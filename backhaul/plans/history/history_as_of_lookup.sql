-- The customer's lifetime and 90-day totals in the history, just before each order of the feed.
SELECT o.order_id, o.customer_id, count(p.order_id) AS hist_order_count,
    count(*) FILTER (p.is_returned = 1) AS hist_return_count, coalesce(avg(p.is_returned), 0) AS hist_return_rate,
    coalesce(sum(p.total_amount), 0)::DECIMAL(20, 2) AS hist_spend_sum,
    count(*) FILTER (p.order_date >= o.order_date - INTERVAL 90 DAY) AS hist_order_count_90d,
    count(*) FILTER (p.order_date >= o.order_date - INTERVAL 90 DAY AND p.is_returned = 1) AS hist_return_count_90d,
    coalesce(hist_return_count_90d / nullif(hist_order_count_90d, 0), 0) AS hist_return_rate_90d,
    coalesce(sum(p.total_amount) FILTER (p.order_date >= o.order_date - INTERVAL 90 DAY), 0)::DECIMAL(20, 2)
        AS hist_spend_sum_90d
FROM (SELECT DISTINCT order_id, customer_id, order_date FROM shop_orders) o
LEFT JOIN order_history p ON p.customer_id = o.customer_id AND p.order_date < o.order_date
GROUP BY o.order_id, o.customer_id
