-- The cells of five crosses, with the extremes among cells of at least ten orders.
WITH pairs AS (
    SELECT 'category_payment' AS cross_name, category AS first_value, payment_method AS second_value, is_returned
    FROM order_history
    UNION ALL SELECT 'category_channel', category, channel_type, is_returned FROM order_history
    UNION ALL SELECT 'province_payment', province, payment_method, is_returned FROM order_history
    UNION ALL SELECT 'gender_province', gender, province, is_returned FROM order_history
    UNION ALL SELECT 'category_province', category, province, is_returned FROM order_history
), cells AS (
    SELECT cross_name, first_value, second_value, count(*) AS order_count, sum(is_returned) / count(*) AS return_rate
    FROM pairs
    WHERE first_value IS NOT NULL AND second_value IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    order_count >= 10 AND row_number() OVER (
        PARTITION BY cross_name, order_count >= 10 ORDER BY return_rate DESC, first_value, second_value) = 1 AS is_highest,
    order_count >= 10 AND row_number() OVER (
        PARTITION BY cross_name, order_count >= 10 ORDER BY return_rate, first_value, second_value) = 1 AS is_lowest
FROM cells
