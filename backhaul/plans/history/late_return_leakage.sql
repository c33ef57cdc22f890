-- Returns that plain windows count although they were unknown at order time.
WITH windows AS (
    SELECT o.order_id, o.window_days, count(p.order_id) AS counted,
        count(p.order_id) FILTER (p.return_date IS NULL OR p.return_date >= o.order_date) AS early
    FROM (SELECT *, unnest([30, 60, 90, 180, 365]) AS window_days FROM order_history WHERE order_date IS NOT NULL) o
    LEFT JOIN order_history p ON p.customer_id = o.customer_id AND p.is_returned = 1
        AND p.order_date < o.order_date AND p.order_date >= o.order_date - to_days(o.window_days)
    GROUP BY ALL
)
SELECT window_days, count(*) AS order_count, sum(counted)::BIGINT AS counted_returns,
    sum(early)::BIGINT AS unknown_returns, count(*) FILTER (early > 0) AS leaking_orders,
    coalesce(unknown_returns / nullif(counted_returns, 0), 0) AS unknown_share
FROM windows
GROUP BY window_days
