-- Return rate by six whole-number attributes.
WITH segmented AS (
    SELECT is_returned, order_hour, delivery_time_expected_days, is_repurchased_item,
        delivery_days - delivery_time_expected_days AS delivery_gap,
        CASE WHEN age BETWEEN 18 AND 24 THEN 24 WHEN age BETWEEN 25 AND 35 THEN 35
            WHEN age BETWEEN 36 AND 50 THEN 50 WHEN age BETWEEN 51 AND 100 THEN 100 END AS age_band,
        CASE WHEN customer_age_days BETWEEN 1 AND 365 THEN 365 WHEN customer_age_days BETWEEN 366 AND 1095 THEN 1095
            WHEN customer_age_days BETWEEN 1096 AND 3650 THEN 3650 END AS tenure_band
    FROM order_history
)
SELECT dimension, segment, count(*) AS order_count, 100 * avg(is_returned) AS return_rate_pct
FROM segmented UNPIVOT (segment FOR dimension IN (COLUMNS(* EXCLUDE (is_returned))))
GROUP BY ALL
