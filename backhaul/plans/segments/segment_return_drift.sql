WITH cells AS (
    SELECT unnest(['category', 'payment_method', 'province']) AS dimension,
           unnest([category, payment_method, province]) AS value,
           date_trunc('month', order_date)::DATE AS order_month, is_returned
    FROM order_history
    WHERE order_date IS NOT NULL
), months AS (
    SELECT dimension,
           coalesce(nullif(regexp_replace(value, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), ''), 'Unknown') AS segment,
           order_month, count(*) AS order_count, sum(is_returned)::BIGINT AS return_count, avg(is_returned) AS return_rate
    FROM cells
    GROUP BY ALL
)
SELECT m.*,
       max(e.return_rate) FILTER (e.order_month = m.order_month - INTERVAL 1 MONTH) AS previous_rate,
       sum(e.return_count) / sum(e.order_count) AS baseline_rate,
       m.return_rate - sum(e.return_count) / sum(e.order_count) AS drift
FROM months m
LEFT JOIN months e ON e.dimension = m.dimension AND e.segment = m.segment AND e.order_month < m.order_month
GROUP BY m.dimension, m.segment, m.order_month, m.order_count, m.return_count, m.return_rate
