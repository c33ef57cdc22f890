-- Gaps filled with each column's median or most frequent value.
SELECT order_id,
    coalesce(age, (SELECT median(age::DOUBLE) FROM order_history), 0) AS age,
    coalesce(product_rating, (SELECT median(product_rating::DOUBLE) FROM order_history), 0) AS product_rating,
    coalesce(total_amount, (SELECT median(total_amount::DOUBLE) FROM order_history), 0) AS total_amount,
    coalesce(hist_return_rate, (SELECT median(hist_return_rate::DOUBLE) FROM order_history), 0) AS hist_return_rate,
    coalesce(gender, (SELECT gender FROM order_history WHERE gender IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1), 'Unknown') AS gender,
    coalesce(province, (SELECT province FROM order_history WHERE province IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1), 'Unknown') AS province,
    coalesce(category, (SELECT category FROM order_history WHERE category IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1), 'Unknown') AS category,
    coalesce(payment_method, (SELECT payment_method FROM order_history WHERE payment_method IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1), 'Unknown') AS payment_method,
    (8 - list_count([o.age, o.product_rating, o.total_amount, o.hist_return_rate])
        - list_count([o.gender, o.province, o.category, o.payment_method]))::INT AS filled_cells
FROM order_history o
