-- Orders and returns per customer and Monday-to-Sunday week.
SELECT customer_id, date_trunc('week', order_date)::DATE + 6 AS week_end, count(*) AS order_count,
    count(*) FILTER (is_returned = 1) AS return_count
FROM (SELECT DISTINCT * FROM shop_orders)
WHERE order_date IS NOT NULL
GROUP BY ALL
