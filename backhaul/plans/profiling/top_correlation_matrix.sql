-- Pairwise correlations among the sixteen columns most correlated with the label.
WITH numbers AS (
    SELECT order_id, COLUMNS([
        'age', 'customer_age_days', 'product_rating', 'avg_delivery_days', 'damage_rate', 'promo_discount_rate',
        'quantity', 'unit_price', 'tier_discount_pct', 'campaign_discount_pct', 'total_discount_pct',
        'discount_applied_amount', 'total_amount', 'delivery_time_expected_days', 'delivery_days', 'delay_days',
        'is_repurchased_item', 'order_hour', 'days_since_last_order', 'hist_order_count', 'hist_return_rate',
        'refund_amount', 'risk_score', 'is_returned'])::DOUBLE
    FROM order_history
), cells AS (
    SELECT * FROM numbers UNPIVOT (x FOR name IN (COLUMNS(* EXCLUDE (order_id))))
), pairs AS (
    SELECT a.name AS column_a, b.name AS column_b, count(*) AS pair_count, nullif(corr(a.x, b.x), 'NaN') AS correlation
    FROM cells a JOIN cells b USING (order_id)
    GROUP BY ALL
), kept AS (
    SELECT column_a, row_number() OVER (ORDER BY abs(correlation) DESC, column_a)::INT AS rank_a
    FROM pairs
    WHERE column_b = 'is_returned' AND correlation IS NOT NULL
    QUALIFY rank_a <= 16
)
SELECT column_a, column_b, rank_a, pair_count, correlation
FROM pairs JOIN kept USING (column_a)
WHERE column_b IN (SELECT column_a FROM kept)
