-- Shape, keys, label balance, date range and gaps of the order history.
WITH gaps AS (
    SELECT name, if(name = 'return_date', 0, absent) AS absent
    FROM (SELECT count(*) - count(COLUMNS(*)) FROM order_history) UNPIVOT (absent FOR name IN (COLUMNS(*)))
)
SELECT count(*) AS row_count, (SELECT count(*) FROM gaps)::INT AS column_count,
    count(DISTINCT order_id) AS distinct_orders, count(DISTINCT customer_id) AS distinct_customers,
    count(*) FILTER (is_returned = 1) AS returned_orders, count(*) FILTER (is_returned = 0) AS not_returned_orders,
    avg(is_returned) AS return_rate, min(order_date) AS min_order_date, max(order_date) AS max_order_date,
    (SELECT sum(absent) FROM gaps)::BIGINT AS missing_cells,
    (SELECT coalesce(list(name ORDER BY name), []) FROM gaps WHERE absent > 0) AS columns_with_gaps,
    (SELECT count(*) = 65 AND sum(absent) = 0 FROM gaps) AND count(DISTINCT order_id) = count(*) AS passed
FROM order_history
