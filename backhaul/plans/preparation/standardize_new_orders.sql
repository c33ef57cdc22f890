-- New orders filled and scaled with the history's statistics.
WITH orders AS (
    SELECT *, true AS learned FROM order_history UNION ALL BY NAME SELECT DISTINCT *, false AS learned FROM shop_orders
), numbers AS (
    SELECT order_id, learned, COLUMNS([
        'quantity', 'unit_price', 'total_discount_pct', 'total_amount', 'delivery_time_expected_days', 'order_hour'])::DOUBLE
    FROM orders
), filled AS (
    SELECT order_id, learned, name, coalesce(x, median(x) FILTER (learned) OVER (PARTITION BY name), 0) AS x
    FROM numbers UNPIVOT INCLUDE NULLS (x FOR name IN (COLUMNS(* EXCLUDE (order_id, learned))))
), scales AS (
    SELECT name, avg(x) AS mean, coalesce(nullif(stddev_pop(x), 0), 1) AS deviation FROM filled WHERE learned GROUP BY name
)
SELECT order_id,
    max((x - mean) / deviation) FILTER (name = 'quantity') AS quantity_z,
    max((x - mean) / deviation) FILTER (name = 'unit_price') AS unit_price_z,
    max((x - mean) / deviation) FILTER (name = 'total_discount_pct') AS total_discount_pct_z,
    max((x - mean) / deviation) FILTER (name = 'total_amount') AS total_amount_z,
    max((x - mean) / deviation) FILTER (name = 'delivery_time_expected_days') AS delivery_time_expected_days_z,
    max((x - mean) / deviation) FILTER (name = 'order_hour') AS order_hour_z
FROM filled JOIN scales USING (name)
WHERE NOT learned
GROUP BY order_id
