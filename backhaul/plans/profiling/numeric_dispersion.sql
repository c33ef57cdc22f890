-- Descriptive statistics. DuckDB's skewness and kurtosis are the bias-corrected ones.
WITH numbers AS (
    SELECT COLUMNS(['customer_age_days', 'unit_price', 'quantity', 'total_discount_pct', 'total_amount',
        'product_rating', 'delivery_days', 'delivery_time_expected_days', 'hist_order_count', 'hist_return_rate',
        'days_since_last_order'])::DOUBLE
    FROM order_history
)
SELECT column_name, count(x) AS value_count, avg(x) AS mean, min(x) AS min_value, quantile_cont(x, 0.25) AS q1,
    median(x) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max_value, q3 - q1 AS iqr, var_samp(x) AS variance,
    stddev_samp(x) AS std_dev, if(count(x) >= 3 AND min(x) = max(x), 0, skewness(x)) AS skewness,
    if(count(x) >= 4 AND min(x) = max(x), 0, kurtosis(x)) AS kurtosis
FROM numbers UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
