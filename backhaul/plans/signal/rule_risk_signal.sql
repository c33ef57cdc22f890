-- The additive risk signal.
WITH ranked AS (
    SELECT *, (rank() OVER (ORDER BY coalesce(total_amount, 0))
        + (count(*) OVER (PARTITION BY coalesce(total_amount, 0)) - 1) / 2) / count(*) OVER () AS amount_rank
    FROM order_history
)
SELECT order_id, amount_rank, round(
    5.25 * coalesce(hist_return_rate, 0) + 0.085 * least(coalesce(hist_order_count, 0), 18)
    + 13.5 * coalesce(damage_rate, 0) - 0.55 * coalesce(is_repurchased_item, 0)
    + 0.92 * greatest(0, 4.6 - coalesce(product_rating, 4.3)) + 0.65 * (amount_rank - 0.5)
    + if(payment_method = 'COD', 1.1, 0) + if(total_discount_pct >= 0.15, 1.2, 0) + if(is_fragile, 0.8, 0)
    + if(courier_type = 'Eco', 0.65, 0) + if(days_since_last_order BETWEEN 0 AND 7, 0.48, 0)
    + CASE category WHEN 'Fashion' THEN 0.75 WHEN 'Electronics' THEN 0.6 WHEN 'Home_Appliance' THEN 0.35
        WHEN 'Cosmetics' THEN 0.25 WHEN 'Supplement' THEN -0.15 ELSE 0 END
    + CASE province WHEN 'Remote_Area' THEN 0.95 WHEN 'Phuket' THEN 0.25 WHEN 'Songkhla' THEN 0.25
        WHEN 'Bangkok' THEN -0.2 ELSE 0 END
    + CASE channel_type WHEN 'TikTok' THEN 0.4 WHEN 'Shopee' THEN 0.22 WHEN 'TV_Show' THEN 0.05
        WHEN 'Mobile_App' THEN -0.08 ELSE 0 END
    + CASE membership_tier WHEN 'Bronze' THEN 0.35 WHEN 'Silver' THEN 0.12 WHEN 'Gold' THEN -0.1
        WHEN 'Platinum' THEN -0.24 ELSE 0 END, 9) AS signal
FROM ranked
