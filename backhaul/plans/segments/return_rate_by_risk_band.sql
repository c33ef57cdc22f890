-- Return rate by bands of rating, discount and stored return history.
WITH numbers AS (
    SELECT is_returned, product_rating AS r, total_discount_pct AS d, hist_return_rate AS h FROM order_history
), banded AS (
    SELECT is_returned,
        CASE WHEN r > 5 THEN NULL WHEN r > 4.5 THEN '4.5-5' WHEN r > 4 THEN '4-4.5' WHEN r > 3 THEN '3-4'
            WHEN r > 2 THEN '2-3' WHEN r > 0 THEN '1-2' END AS product_rating,
        CASE WHEN d > 1 THEN NULL WHEN d > 0.2 THEN '20%+' WHEN d > 0.1 THEN '11-20%' WHEN d > 0.05 THEN '6-10%'
            WHEN d > 0 THEN '1-5%' WHEN d = 0 THEN 'none' END AS total_discount_pct,
        CASE WHEN h > 1 THEN NULL WHEN h > 0.2 THEN 'over 20%' WHEN h > 0 THEN 'up to 20%'
            WHEN h = 0 THEN 'never returned' END AS hist_return_rate
    FROM numbers
)
SELECT column_name, band, count(*) AS order_count, sum(is_returned)::BIGINT AS return_count,
    avg(is_returned) AS return_rate
FROM banded UNPIVOT (band FOR column_name IN (product_rating, total_discount_pct, hist_return_rate))
GROUP BY ALL
