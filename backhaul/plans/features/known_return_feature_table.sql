-- Customer windows in which a return counts from its return date. The random split is not stated here.
WITH past AS (
    SELECT *, if(is_returned = 1, return_date, NULL) AS came_back FROM order_history
)
SELECT o.order_id, o.customer_id,
    count(*) FILTER (p.order_date >= o.order_date - INTERVAL 30 DAY) AS hist_order_count_30d,
    count(*) FILTER (p.came_back < o.order_date AND p.came_back >= o.order_date - INTERVAL 30 DAY)
        AS hist_return_count_30d,
    coalesce(hist_return_count_30d / nullif(hist_order_count_30d, 0), 0) AS hist_return_rate_30d,
    coalesce(sum(p.total_amount) FILTER (p.order_date >= o.order_date - INTERVAL 30 DAY), 0)::DECIMAL(20, 2)
        AS hist_spend_sum_30d,
    count(*) FILTER (p.order_date >= o.order_date - INTERVAL 60 DAY) AS hist_order_count_60d,
    count(*) FILTER (p.came_back < o.order_date AND p.came_back >= o.order_date - INTERVAL 60 DAY)
        AS hist_return_count_60d,
    coalesce(hist_return_count_60d / nullif(hist_order_count_60d, 0), 0) AS hist_return_rate_60d,
    coalesce(sum(p.total_amount) FILTER (p.order_date >= o.order_date - INTERVAL 60 DAY), 0)::DECIMAL(20, 2)
        AS hist_spend_sum_60d,
    count(*) FILTER (p.order_date >= o.order_date - INTERVAL 90 DAY) AS hist_order_count_90d,
    count(*) FILTER (p.came_back < o.order_date AND p.came_back >= o.order_date - INTERVAL 90 DAY)
        AS hist_return_count_90d,
    coalesce(hist_return_count_90d / nullif(hist_order_count_90d, 0), 0) AS hist_return_rate_90d,
    coalesce(sum(p.total_amount) FILTER (p.order_date >= o.order_date - INTERVAL 90 DAY), 0)::DECIMAL(20, 2)
        AS hist_spend_sum_90d,
    count(*) FILTER (p.order_date >= o.order_date - INTERVAL 180 DAY) AS hist_order_count_180d,
    count(*) FILTER (p.came_back < o.order_date AND p.came_back >= o.order_date - INTERVAL 180 DAY)
        AS hist_return_count_180d,
    coalesce(hist_return_count_180d / nullif(hist_order_count_180d, 0), 0) AS hist_return_rate_180d,
    coalesce(sum(p.total_amount) FILTER (p.order_date >= o.order_date - INTERVAL 180 DAY), 0)::DECIMAL(20, 2)
        AS hist_spend_sum_180d,
    count(*) FILTER (p.order_date >= o.order_date - INTERVAL 365 DAY) AS hist_order_count_365d,
    count(*) FILTER (p.came_back < o.order_date AND p.came_back >= o.order_date - INTERVAL 365 DAY)
        AS hist_return_count_365d,
    coalesce(hist_return_count_365d / nullif(hist_order_count_365d, 0), 0) AS hist_return_rate_365d,
    coalesce(sum(p.total_amount) FILTER (p.order_date >= o.order_date - INTERVAL 365 DAY), 0)::DECIMAL(20, 2)
        AS hist_spend_sum_365d,
    coalesce(floor(epoch(o.order_date - max(p.came_back) FILTER (p.came_back < o.order_date)) / 86400), -1)::INT
        AS days_since_last_return,
    o.is_returned
FROM order_history o
LEFT JOIN past p ON p.customer_id = o.customer_id AND p.order_date < o.order_date
GROUP BY o.order_id, o.customer_id, o.order_date, o.is_returned
