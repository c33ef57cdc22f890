-- Each customer, product, courier and promotion as its first order describes it.
WITH members AS (
    SELECT 'customer' AS dimension, customer_id AS member_id, order_id, order_date, customer_name AS member_name,
        membership_tier AS attribute
    FROM order_history
    UNION ALL SELECT 'product', product_id, order_id, order_date, product_name, category FROM order_history
    UNION ALL SELECT 'courier', courier_id, order_id, order_date, courier_name, courier_type FROM order_history
    UNION ALL SELECT 'promotion', promo_id, order_id, order_date, promo_name, promo_type FROM order_history
)
SELECT dimension, member_id, order_id AS source_order_id, member_name, attribute
FROM members
WHERE member_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY dimension, member_id ORDER BY order_date NULLS LAST, order_id) = 1
