-- Risky buying patterns per order.
SELECT order_id, delivery_days - delivery_time_expected_days AS delivery_gap,
    coalesce(channel_type = 'TV_Show' AND order_hour IN (8, 9, 10)
        OR channel_type = 'TikTok' AND order_hour IN (21, 22, 23), false)::INT AS is_peak_hour,
    coalesce(category = 'Fashion' AND channel_type = 'TV_Show', false)::INT AS is_fashion_tv,
    coalesce(category = 'Fashion' AND quantity > 1, false)::INT AS is_bracketing,
    if(category = 'Fashion', is_peak_hour, 0) AS is_impulse_buy,
    coalesce(payment_method = 'COD', false)::INT AS is_cod,
    if(total_discount_pct > 0.2, is_cod, 0) AS is_low_commitment,
    coalesce(province = 'Remote_Area', false)::INT AS is_remote_area,
    if(province IN ('Chiang Mai', 'Phuket', 'Songkhla'), is_cod, 0) AS is_long_distance_cod,
    coalesce(delivery_gap > 0 AND province IN ('Chiang Mai', 'Phuket', 'Songkhla', 'Remote_Area'), false)::INT
        AS is_high_friction,
    is_impulse_buy * is_high_friction * is_low_commitment AS is_perfect_storm,
    if(category = 'Fashion' AND delivery_gap > 0, is_cod, 0) AS is_late_fashion_cod
FROM order_history
