-- Each order with its lookups, its latest score and its latest return.
WITH latest_score AS (
    SELECT * FROM risk_scores
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY scored_at DESC NULLS LAST, score_id DESC) = 1
), latest_return AS (
    SELECT * FROM order_returns
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY return_date DESC NULLS LAST, return_id DESC) = 1
)
SELECT o.order_id, o.order_date, o.customer_id, c.membership_tier, c.province, o.product_id, p.category,
    s.supplier_name, s.contact AS supplier_contact, k.courier_name, m.promo_name,
    m.discount_rate AS promo_discount_rate, o.unit_price, o.total_amount,
    o.delivery_days - o.delivery_time_expected_days AS delay_days, r.return_id, r.return_date, r.refund_amount,
    x.score_id, x.risk_score, o.is_returned
FROM (SELECT DISTINCT * FROM shop_orders) o
LEFT JOIN shop_customers c ON c.customer_id = o.customer_id
LEFT JOIN shop_products p ON p.product_id = o.product_id
LEFT JOIN shop_suppliers s ON s.supplier_id = p.supplier_id
LEFT JOIN couriers k ON k.courier_id = o.courier_id
LEFT JOIN promotions m ON m.promo_id = o.promo_id
LEFT JOIN latest_score x ON x.order_id = o.order_id
LEFT JOIN latest_return r ON r.order_id = o.order_id
