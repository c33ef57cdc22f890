-- Orders, returns and score range per stored risk tier.
SELECT risk_tier, count(*) AS order_count, sum(is_returned)::BIGINT AS return_count, avg(is_returned) AS return_rate,
    min(risk_score)::DOUBLE AS lowest, max(risk_score)::DOUBLE AS highest
FROM order_history
WHERE risk_score IS NOT NULL AND risk_tier IN ('Low', 'Medium', 'High')
GROUP BY risk_tier
