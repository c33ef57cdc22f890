-- Completeness and label correlation of lagged labels over seven lookback lengths.
WITH sequenced AS (
    SELECT order_id, customer_id, order_date, is_returned, row_number() OVER customer AS place,
        lag(is_returned) OVER customer AS lagged
    FROM order_history
    WHERE order_date IS NOT NULL
    WINDOW customer AS (PARTITION BY customer_id ORDER BY order_date, order_id)
), windows AS (
    SELECT o.order_id, o.is_returned, o.window_days, count(p.lagged)::DOUBLE AS order_count, avg(p.lagged) AS return_rate
    FROM (SELECT *, unnest([7, 14, 30, 60, 90, 180, 365]) AS window_days FROM sequenced) o
    JOIN sequenced p
        ON p.customer_id = o.customer_id AND p.place <= o.place AND p.order_date > o.order_date - to_days(o.window_days)
    GROUP BY ALL
)
SELECT measure, window_days, count(x) AS non_null_count, 100 * avg((x IS NULL)::INT) AS null_pct,
    coalesce(100 * avg((x = 0)::INT), 0) AS zero_pct, stddev_samp(x) AS std_dev,
    nullif(corr(x, is_returned), 'NaN') AS correlation
FROM windows UNPIVOT INCLUDE NULLS (x FOR measure IN (order_count, return_rate))
GROUP BY ALL
