-- Customer history over all earlier rows, those of the same instant included.
SELECT o.order_id, o.customer_id, count(p.order_id) AS hist_order_count,
    coalesce(avg(p.is_returned), 0) AS hist_return_rate,
    coalesce(floor(epoch(o.order_date - max(p.order_date)) / 86400), 999)::INT AS days_since_last_order,
    coalesce(floor(epoch(o.order_date - max(p.order_date) FILTER (p.is_returned = 1)) / 86400), 999)::INT
        AS days_since_last_return,
    count(*) FILTER (p.order_date >= o.order_date - INTERVAL 30 DAY) AS hist_order_count_30d,
    count(*) FILTER (p.order_date >= o.order_date - INTERVAL 30 DAY AND p.is_returned = 1) AS hist_return_count_30d,
    coalesce(hist_return_count_30d / nullif(hist_order_count_30d, 0), 0) AS hist_return_rate_30d,
    coalesce(sum(p.total_amount) FILTER (p.order_date >= o.order_date - INTERVAL 30 DAY), 0)::DECIMAL(20, 2)
        AS hist_spend_sum_30d,
    count(*) FILTER (p.order_date >= o.order_date - INTERVAL 60 DAY) AS hist_order_count_60d,
    count(*) FILTER (p.order_date >= o.order_date - INTERVAL 60 DAY AND p.is_returned = 1) AS hist_return_count_60d,
    coalesce(hist_return_count_60d / nullif(hist_order_count_60d, 0), 0) AS hist_return_rate_60d,
    coalesce(sum(p.total_amount) FILTER (p.order_date >= o.order_date - INTERVAL 60 DAY), 0)::DECIMAL(20, 2)
        AS hist_spend_sum_60d,
    count(*) FILTER (p.order_date >= o.order_date - INTERVAL 90 DAY) AS hist_order_count_90d,
    count(*) FILTER (p.order_date >= o.order_date - INTERVAL 90 DAY AND p.is_returned = 1) AS hist_return_count_90d,
    coalesce(hist_return_count_90d / nullif(hist_order_count_90d, 0), 0) AS hist_return_rate_90d,
    coalesce(sum(p.total_amount) FILTER (p.order_date >= o.order_date - INTERVAL 90 DAY), 0)::DECIMAL(20, 2)
        AS hist_spend_sum_90d,
    count(*) FILTER (p.order_date >= o.order_date - INTERVAL 180 DAY) AS hist_order_count_180d,
    count(*) FILTER (p.order_date >= o.order_date - INTERVAL 180 DAY AND p.is_returned = 1) AS hist_return_count_180d,
    coalesce(hist_return_count_180d / nullif(hist_order_count_180d, 0), 0) AS hist_return_rate_180d,
    coalesce(sum(p.total_amount) FILTER (p.order_date >= o.order_date - INTERVAL 180 DAY), 0)::DECIMAL(20, 2)
        AS hist_spend_sum_180d,
    count(*) FILTER (p.order_date >= o.order_date - INTERVAL 365 DAY) AS hist_order_count_365d,
    count(*) FILTER (p.order_date >= o.order_date - INTERVAL 365 DAY AND p.is_returned = 1) AS hist_return_count_365d,
    coalesce(hist_return_count_365d / nullif(hist_order_count_365d, 0), 0) AS hist_return_rate_365d,
    coalesce(sum(p.total_amount) FILTER (p.order_date >= o.order_date - INTERVAL 365 DAY), 0)::DECIMAL(20, 2)
        AS hist_spend_sum_365d,
    coalesce(o.damage_rate >= (SELECT quantile_cont(damage_rate, 0.75) - 1e-12 FROM order_history)
        OR o.avg_delivery_days >= (SELECT quantile_cont(avg_delivery_days, 0.75) - 1e-12 FROM order_history),
        false)::INT AS logistics_risk,
    o.is_returned
FROM order_history o
LEFT JOIN order_history p ON p.customer_id = o.customer_id
    AND p.order_date <= o.order_date AND (p.order_date < o.order_date OR p.order_id < o.order_id)
GROUP BY o.order_id, o.customer_id, o.order_date, o.damage_rate, o.avg_delivery_days, o.is_returned
