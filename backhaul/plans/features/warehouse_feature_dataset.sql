-- The warehouse's features. The hashed split is not stated here.
WITH history AS (
    SELECT o.order_id, count(p.order_id) AS orders, coalesce(avg(p.is_returned), 0) AS rate,
        max(p.order_date)::DATE AS last_order, (max(p.order_date) FILTER (p.is_returned = 1))::DATE AS last_return
    FROM order_history o
    LEFT JOIN order_history p ON p.customer_id = o.customer_id AND p.order_date < o.order_date
    GROUP BY o.order_id
)
SELECT order_id, orders AS hist_order_count, rate AS hist_return_rate,
    coalesce(order_date::DATE - last_order, 999)::INT AS days_since_last_order,
    coalesce(order_date::DATE - last_return, 999)::INT AS days_since_last_return,
    dayofweek(order_date)::INT AS order_dayofweek,
    CASE WHEN age < 25 THEN 'under_25' WHEN age < 35 THEN '25_34' WHEN age < 45 THEN '35_44'
        WHEN age < 55 THEN '45_54' ELSE '55_plus' END AS age_group,
    coalesce(regexp_matches(payment_method, 'cod|cash', 'i'), false)::INT AS is_cod,
    coalesce(regexp_matches(payment_method, 'bank|transfer', 'i'), false)::INT AS is_bank_transfer,
    coalesce(regexp_matches(payment_method, 'credit|card', 'i'), false)::INT AS is_credit_card,
    coalesce(total_amount >= quantile_cont(total_amount::DOUBLE, 0.75) OVER (), false)::INT AS high_value_order,
    concat(membership_tier, '__', payment_method) AS tier_payment
FROM order_history JOIN history USING (order_id)
