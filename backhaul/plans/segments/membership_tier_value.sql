-- Spend and returns per membership tier.
SELECT membership_tier, count(*) AS order_count, sum(is_returned)::BIGINT AS return_count,
    avg(is_returned) AS return_rate, avg(total_amount) AS avg_amount,
    list_position(['Bronze', 'Silver', 'Gold', 'Platinum'], membership_tier) AS tier_ordinal
FROM order_history
WHERE membership_tier IS NOT NULL
GROUP BY membership_tier
