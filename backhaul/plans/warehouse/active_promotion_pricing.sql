-- Each order priced with its tier discount and the lowest-numbered promotion then active.
WITH matched AS (
    SELECT o.order_id, o.unit_price, o.quantity, count(p.promo_id) AS active_count,
        coalesce(min(p.promo_id), 'PROMO_NONE') AS active_promo_id,
        coalesce(first(p.discount_rate ORDER BY p.promo_id), 0) AS campaign_pct,
        CASE any_value(c.membership_tier) WHEN 'Bronze' THEN 0.05 WHEN 'Silver' THEN 0.10 WHEN 'Gold' THEN 0.15
            WHEN 'Platinum' THEN 0.20 ELSE 0 END::DOUBLE AS tier_pct
    FROM (SELECT DISTINCT * FROM shop_orders) o
    LEFT JOIN shop_customers c ON c.customer_id = o.customer_id
    LEFT JOIN promotions p
        ON p.promo_id != 'PROMO_NONE' AND o.order_date BETWEEN p.start_date::TIMESTAMP AND p.end_date::TIMESTAMP
    GROUP BY o.order_id, o.unit_price, o.quantity
)
SELECT order_id, active_count, active_promo_id, campaign_pct, tier_pct,
    least(greatest(campaign_pct + tier_pct, 0), 0.35) AS total_pct,
    unit_price::DOUBLE * quantity * (1 - total_pct) AS priced_amount
FROM matched
