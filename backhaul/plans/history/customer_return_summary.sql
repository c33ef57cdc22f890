-- Each customer's totals and first order ids.
WITH sequenced AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_date NULLS LAST, order_id) AS place
    FROM order_history
)
SELECT customer_id, first(customer_name ORDER BY place) FILTER (customer_name IS NOT NULL) AS customer_name,
    count(*) AS total_orders, sum(is_returned)::BIGINT AS return_count, avg(is_returned) AS return_rate,
    return_count || '/' || total_orders AS formula,
    min(order_date) AS first_order_date, max(order_date) AS last_order_date,
    coalesce(array_to_string((list(order_id ORDER BY place) FILTER (is_returned = 1))[:12], ', '), '')
        AS returned_order_ids,
    coalesce(array_to_string((list(order_id ORDER BY place) FILTER (is_returned = 0))[:12], ', '), '')
        AS kept_order_ids
FROM sequenced
GROUP BY customer_id
