-- Return rate by channel and hour, and by province and delivery gap.
WITH cells AS (
    SELECT 'channel_hour' AS heatmap, channel_type AS segment, order_hour AS step, is_returned FROM order_history
    UNION ALL
    SELECT 'province_delivery_gap', province, delivery_days - delivery_time_expected_days, is_returned
    FROM order_history
)
SELECT heatmap, segment, step, count(*) AS order_count, sum(is_returned)::BIGINT AS return_count,
    avg(is_returned) AS return_rate
FROM cells
WHERE segment IS NOT NULL AND step IS NOT NULL
GROUP BY ALL
