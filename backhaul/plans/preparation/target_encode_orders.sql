-- Each text value of a new order as its smoothed return rate in the history.
WITH feed AS (
    SELECT DISTINCT order_id, channel_type, payment_method, province, category, brand, membership_tier
    FROM shop_orders LEFT JOIN shop_customers USING (customer_id) LEFT JOIN shop_products USING (product_id)
), prior AS (
    SELECT 10 * avg(is_returned) FROM order_history
)
SELECT order_id,
    (SELECT (coalesce(sum(is_returned), 0) + (FROM prior)) / (count(*) + 10) FROM order_history h
        WHERE coalesce(h.channel_type, '__MISSING__') = coalesce(f.channel_type, '__MISSING__')) AS channel_type_enc,
    (SELECT (coalesce(sum(is_returned), 0) + (FROM prior)) / (count(*) + 10) FROM order_history h
        WHERE coalesce(h.payment_method, '__MISSING__') = coalesce(f.payment_method, '__MISSING__')) AS payment_method_enc,
    (SELECT (coalesce(sum(is_returned), 0) + (FROM prior)) / (count(*) + 10) FROM order_history h
        WHERE coalesce(h.province, '__MISSING__') = coalesce(f.province, '__MISSING__')) AS province_enc,
    (SELECT (coalesce(sum(is_returned), 0) + (FROM prior)) / (count(*) + 10) FROM order_history h
        WHERE coalesce(h.category, '__MISSING__') = coalesce(f.category, '__MISSING__')) AS category_enc,
    (SELECT (coalesce(sum(is_returned), 0) + (FROM prior)) / (count(*) + 10) FROM order_history h
        WHERE coalesce(h.brand, '__MISSING__') = coalesce(f.brand, '__MISSING__')) AS brand_enc
FROM feed f
