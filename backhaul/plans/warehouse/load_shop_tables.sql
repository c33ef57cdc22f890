-- Rows, distinct keys and rows with a dangling id in each shop table.
SELECT 'shop_orders' AS table_name, count(*) AS row_count, count(DISTINCT order_id) AS distinct_keys,
    count(*) FILTER (customer_id NOT IN (SELECT customer_id FROM shop_customers)
        OR product_id NOT IN (SELECT product_id FROM shop_products)
        OR courier_id NOT IN (SELECT courier_id FROM couriers)
        OR promo_id NOT IN (SELECT promo_id FROM promotions)) AS orphan_rows
FROM shop_orders
UNION ALL
SELECT 'shop_products', count(*), count(DISTINCT product_id),
    count(*) FILTER (supplier_id NOT IN (SELECT supplier_id FROM shop_suppliers))
FROM shop_products
UNION ALL
SELECT 'order_returns', count(*), count(DISTINCT return_id),
    count(*) FILTER (order_id NOT IN (SELECT order_id FROM shop_orders))
FROM order_returns
UNION ALL
SELECT 'risk_scores', count(*), count(DISTINCT score_id),
    count(*) FILTER (order_id NOT IN (SELECT order_id FROM shop_orders))
FROM risk_scores
UNION ALL SELECT 'shop_customers', count(*), count(DISTINCT customer_id), 0 FROM shop_customers
UNION ALL SELECT 'shop_suppliers', count(*), count(DISTINCT supplier_id), 0 FROM shop_suppliers
UNION ALL SELECT 'couriers', count(*), count(DISTINCT courier_id), 0 FROM couriers
UNION ALL SELECT 'promotions', count(*), count(DISTINCT promo_id), 0 FROM promotions
