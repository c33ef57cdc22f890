-- Return rate between the quintiles of the order amount.
WITH segments AS (
    SELECT unnest(['Budget', 'Economy', 'Standard', 'Premium', 'Luxury']) AS price_segment, unnest(range(5)) AS place,
        unnest(quantile_cont(total_amount::DOUBLE, [0, 0.2, 0.4, 0.6, 0.8])) AS lower_edge,
        unnest(quantile_cont(total_amount::DOUBLE, [0.2, 0.4, 0.6, 0.8, 1])) AS upper_edge
    FROM order_history
), placed AS (
    SELECT * FROM order_history JOIN segments ON total_amount <= upper_edge + 1e-7
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY place) = 1
)
SELECT price_segment, lower_edge, upper_edge, count(*) AS order_count, avg(is_returned) AS return_rate
FROM placed
GROUP BY ALL
