-- The ten brands with the highest return rate.
SELECT row_number() OVER (ORDER BY sum(is_returned) / count(*) DESC, brand)::INT AS brand_rank, brand,
    count(*) AS order_count, 100 * avg(is_returned) AS return_rate_pct
FROM order_history
WHERE brand IS NOT NULL
GROUP BY brand
HAVING count(*) > 5
QUALIFY brand_rank <= 10
