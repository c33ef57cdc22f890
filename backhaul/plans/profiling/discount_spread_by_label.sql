-- The five-number summary of the discount per label.
SELECT is_returned, count(x) AS value_count, min(x) AS min_value, quantile_cont(x, 0.25) AS q1, median(x) AS median,
    quantile_cont(x, 0.75) AS q3, max(x) AS max_value
FROM (SELECT is_returned, total_discount_pct::DOUBLE AS x FROM order_history)
GROUP BY is_returned
