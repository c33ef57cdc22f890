-- The indicator slots of each new order.
WITH feed AS (
    SELECT DISTINCT order_id, channel_type, payment_method, province, category, brand, membership_tier
    FROM shop_orders LEFT JOIN shop_customers USING (customer_id) LEFT JOIN shop_products USING (product_id)
), levels AS (
    SELECT DISTINCT name, coalesce(code, 'Unknown') AS code
    FROM order_history UNPIVOT INCLUDE NULLS (code FOR name IN (channel_type, payment_method, province, category))
), slots AS (
    SELECT *, row_number() OVER (
        ORDER BY list_position(['channel_type', 'payment_method', 'province', 'category'], name), code)::INT - 1 AS slot
    FROM levels
)
SELECT order_id, (SELECT count(*) FROM slots)::INT AS slot_count,
    coalesce(list(slot ORDER BY slot) FILTER (slot IS NOT NULL), []) AS active_slots,
    coalesce(list(regexp_replace(s.name || '_' || s.code, '[^A-Za-z0-9]+', '_', 'g') ORDER BY slot)
        FILTER (slot IS NOT NULL), []) AS active_names,
    list_position(['Bronze', 'Silver', 'Gold', 'Platinum'], membership_tier) AS tier_ordinal
FROM feed UNPIVOT INCLUDE NULLS (code FOR name IN (channel_type, payment_method, province, category)) f
LEFT JOIN slots s ON s.name = f.name AND s.code = coalesce(f.code, 'Unknown')
GROUP BY order_id, membership_tier
