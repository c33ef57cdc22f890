WITH entities AS (
    SELECT unnest(['customer', 'product', 'category', 'courier']) AS entity_type,
           unnest([customer_id, product_id, category, courier_id]) AS entity_id,
           as_of, order_date, coalesce(total_amount, 0) AS spend,
           if(is_returned = 1 AND return_date < as_of, return_date, NULL) AS known_return
    FROM order_history, (SELECT max(order_date)::DATE + INTERVAL 1 DAY AS as_of FROM order_history)
    WHERE order_date < as_of
)
SELECT entity_type, entity_id, as_of,
       count(*) FILTER (order_date >= as_of - INTERVAL 30 DAY) AS hist_order_count_30d,
       count(*) FILTER (known_return >= as_of - INTERVAL 30 DAY) AS hist_return_count_30d,
       coalesce(hist_return_count_30d / nullif(hist_order_count_30d, 0), 0) AS hist_return_rate_30d,
       sum(if(order_date >= as_of - INTERVAL 30 DAY, spend, 0))::DECIMAL(20, 2) AS hist_spend_sum_30d,
       count(*) FILTER (order_date >= as_of - INTERVAL 60 DAY) AS hist_order_count_60d,
       count(*) FILTER (known_return >= as_of - INTERVAL 60 DAY) AS hist_return_count_60d,
       coalesce(hist_return_count_60d / nullif(hist_order_count_60d, 0), 0) AS hist_return_rate_60d,
       sum(if(order_date >= as_of - INTERVAL 60 DAY, spend, 0))::DECIMAL(20, 2) AS hist_spend_sum_60d,
       count(*) FILTER (order_date >= as_of - INTERVAL 90 DAY) AS hist_order_count_90d,
       count(*) FILTER (known_return >= as_of - INTERVAL 90 DAY) AS hist_return_count_90d,
       coalesce(hist_return_count_90d / nullif(hist_order_count_90d, 0), 0) AS hist_return_rate_90d,
       sum(if(order_date >= as_of - INTERVAL 90 DAY, spend, 0))::DECIMAL(20, 2) AS hist_spend_sum_90d,
       count(*) FILTER (order_date >= as_of - INTERVAL 180 DAY) AS hist_order_count_180d,
       count(*) FILTER (known_return >= as_of - INTERVAL 180 DAY) AS hist_return_count_180d,
       coalesce(hist_return_count_180d / nullif(hist_order_count_180d, 0), 0) AS hist_return_rate_180d,
       sum(if(order_date >= as_of - INTERVAL 180 DAY, spend, 0))::DECIMAL(20, 2) AS hist_spend_sum_180d,
       count(*) FILTER (order_date >= as_of - INTERVAL 365 DAY) AS hist_order_count_365d,
       count(*) FILTER (known_return >= as_of - INTERVAL 365 DAY) AS hist_return_count_365d,
       coalesce(hist_return_count_365d / nullif(hist_order_count_365d, 0), 0) AS hist_return_rate_365d,
       sum(if(order_date >= as_of - INTERVAL 365 DAY, spend, 0))::DECIMAL(20, 2) AS hist_spend_sum_365d
FROM entities
WHERE entity_id IS NOT NULL
GROUP BY entity_type, entity_id, as_of
