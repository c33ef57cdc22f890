-- Orders with their lookups, once per return record, labelled by whether one exists.
SELECT o.order_id, o.order_date, c.customer_id, c.gender, c.age, c.membership_tier, c.province, p.product_id,
    p.category, p.brand, p.product_rating, k.courier_id, k.courier_type, m.promo_id,
    m.discount_rate AS promo_discount_rate, o.channel_type, o.payment_method, o.quantity, o.unit_price,
    o.total_discount_pct, o.total_amount, r.return_id, r.return_date, r.return_reason, r.refund_amount,
    (r.return_id IS NOT NULL)::INT AS is_returned
FROM (SELECT DISTINCT * FROM shop_orders) o
LEFT JOIN shop_customers c ON c.customer_id = o.customer_id
LEFT JOIN shop_products p ON p.product_id = o.product_id
LEFT JOIN couriers k ON k.courier_id = o.courier_id
LEFT JOIN promotions m ON m.promo_id = o.promo_id
LEFT JOIN (SELECT DISTINCT * FROM order_returns) r ON r.order_id = o.order_id
