-- Thirty common bins per measure, in whole ten-thousandths.
WITH measures AS (
    SELECT is_returned, customer_age_days, unit_price, total_discount_pct, product_rating,
        delivery_days - delivery_time_expected_days AS delivery_gap
    FROM order_history
), binned AS (
    SELECT feature, is_returned,
        least(30 * (x - min(x) OVER same) // greatest(max(x) OVER same - min(x) OVER same, 1), 29)::INT AS bin_no
    FROM (SELECT is_returned, (COLUMNS(* EXCLUDE (is_returned))::DECIMAL(20, 4) * 10000)::BIGINT FROM measures)
        UNPIVOT (x FOR feature IN (COLUMNS(* EXCLUDE (is_returned))))
    WINDOW same AS (PARTITION BY feature)
)
SELECT feature, is_returned, bin_no, count(*) AS order_count,
    count(*) / sum(count(*)) OVER (PARTITION BY feature, is_returned) AS share
FROM binned
GROUP BY feature, is_returned, bin_no
