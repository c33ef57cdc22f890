-- The order history after merging the feed into it.
SELECT f.order_id, f.customer_id, f.order_date, f.delivery_date, f.total_amount, h.category,
    coalesce(f.is_returned, 0) AS is_returned, if(h.order_id IS NULL, 'inserted', 'updated') AS origin
FROM (SELECT DISTINCT * FROM shop_orders) f
LEFT JOIN order_history h ON h.order_id = f.order_id
UNION ALL
SELECT order_id, customer_id, order_date, delivery_date, total_amount, category, is_returned, 'kept'
FROM order_history
WHERE order_id NOT IN (SELECT order_id FROM shop_orders)
