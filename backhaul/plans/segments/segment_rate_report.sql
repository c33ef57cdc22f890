-- Return rate, lift and rank of the segments of eight dimensions.
WITH numbers AS (
    SELECT *, coalesce(total_discount_pct, 0) AS d, coalesce(product_rating, 0) AS r, coalesce(hist_return_rate, 0) AS h
    FROM order_history
), segmented AS (
    SELECT is_returned, total_amount,
        coalesce(nullif(trim(COLUMNS('^(category|payment_method|channel_type|province|membership_tier)$')), ''), 'Unknown'),
        CASE WHEN d < 0 OR d > 1 THEN 'Unknown' WHEN d > 0.25 THEN '>25%' WHEN d > 0.15 THEN '15-25%'
            WHEN d > 0.10 THEN '10-15%' WHEN d > 0.05 THEN '5-10%' ELSE '<=5%' END AS discount_band,
        CASE WHEN r < 0 OR r > 5 THEN 'Unknown' WHEN r > 4.6 THEN '>4.6' WHEN r > 4.2 THEN '4.2-4.6'
            WHEN r > 3.8 THEN '3.8-4.2' ELSE '<=3.8' END AS rating_band,
        CASE WHEN h < 0 OR h > 1 THEN 'Unknown' WHEN h > 0.75 THEN '75-100%' WHEN h > 0.5 THEN '50-75%'
            WHEN h > 0.25 THEN '25-50%' WHEN h > 0 THEN '0-25%' ELSE '0' END AS history_band
    FROM numbers
), rates AS (
    SELECT dimension, segment, count(*) AS order_count, sum(is_returned)::BIGINT AS return_count,
        return_count / order_count AS return_rate, avg(total_amount) AS avg_amount
    FROM segmented UNPIVOT (segment FOR dimension IN (COLUMNS(* EXCLUDE (is_returned, total_amount))))
    GROUP BY dimension, segment
    HAVING count(*) >= 50
)
SELECT *, return_rate / (SELECT nullif(avg(is_returned), 0) FROM order_history) AS lift,
    row_number() OVER (PARTITION BY dimension ORDER BY return_rate DESC, order_count DESC, segment)::INT AS segment_rank
FROM rates
