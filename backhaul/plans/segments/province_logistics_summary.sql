-- Delivery performance, cash use, leading courier and returns per province.
WITH orders AS (
    SELECT *, delivery_days - delivery_time_expected_days AS gap, coalesce(gap > 0, false) AS late
    FROM order_history
    WHERE province IS NOT NULL
), leaders AS (
    SELECT province, courier_name AS leader FROM orders WHERE courier_name IS NOT NULL GROUP BY province, courier_name
    QUALIFY row_number() OVER (PARTITION BY province ORDER BY count(*) DESC, courier_name) = 1
)
SELECT province, count(*) AS total_orders, avg(delivery_days) AS mean_delivery_days, avg(gap) AS mean_gap,
    avg(100 * damage_rate) AS mean_damage_pct, 100 * avg(late::INT) AS late_pct,
    100 * count(*) FILTER (payment_method = 'COD') / count(*) AS cod_pct, 100 * avg(is_returned) AS return_pct,
    100 * avg(is_returned) FILTER (late) AS return_pct_when_late,
    100 * avg(is_returned) FILTER (NOT late) AS return_pct_when_on_time, any_value(leader) AS top_courier
FROM orders LEFT JOIN leaders USING (province)
GROUP BY province
