-- Features that need only the order itself.
WITH codes AS (
    SELECT order_id, coalesce(nullif(trim(COLUMNS('^(category|province|payment_method|channel_type)$')), ''), 'Unknown')
    FROM order_history
)
SELECT order_id, greatest((order_date::DATE - registration_date) / 30, 0) AS customer_tenure_months,
    coalesce(month(order_date), 0)::INT AS order_month,
    coalesce(isodow(order_date) - 1, 0)::INT AS order_dayofweek,
    coalesce(isodow(order_date) IN (6, 7), false)::INT AS is_weekend,
    CASE WHEN coalesce(age, 0) BETWEEN 0 AND 20 THEN '<20' WHEN age BETWEEN 21 AND 30 THEN '20-30'
        WHEN age BETWEEN 31 AND 40 THEN '30-40' WHEN age BETWEEN 41 AND 50 THEN '40-50'
        WHEN age BETWEEN 51 AND 120 THEN '>50' END AS age_group,
    coalesce(total_discount_pct >= 0.15, false)::INT AS is_high_discount,
    coalesce(product_rating < 4, false)::INT AS low_rating_alert,
    coalesce(total_amount >= quantile_cont(total_amount::DOUBLE, 0.75) OVER (), false)::INT AS high_value_order,
    coalesce(discount_applied_amount::DOUBLE / nullif(unit_price * coalesce(quantity, 1), 0), 0) AS discount_amount_ratio,
    coalesce(total_amount, 0)::DOUBLE / coalesce(nullif(quantity, 0), 1) AS amount_per_item,
    ln(1 + greatest(total_amount::DOUBLE, 0)) AS log_total_amount,
    coalesce(damage_rate * is_fragile::INT, 0) AS logistics_risk,
    c.category || '_' || c.payment_method AS category_payment,
    c.category || '_' || c.channel_type AS category_channel,
    c.province || '_' || c.payment_method AS province_payment
FROM order_history JOIN codes c USING (order_id)
