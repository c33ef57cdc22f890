-- New scores re-tiered by rank onto the history's tier shares and score ranges.
WITH template AS (
    SELECT risk_tier, risk_score FROM order_history
    WHERE risk_score IS NOT NULL AND risk_tier IN ('Low', 'Medium', 'High')
), numbered AS (
    SELECT score_id, row_number() OVER (ORDER BY risk_score, score_id) AS place, count(*) OVER () AS size
    FROM (SELECT DISTINCT * FROM risk_scores WHERE risk_score IS NOT NULL)
), tiered AS (
    SELECT *, CASE
        WHEN place * (SELECT count(*) FROM template) <= size * (SELECT count(*) FROM template WHERE risk_tier = 'Low')
            THEN 'Low'
        WHEN place * (SELECT count(*) FROM template) <= size * (SELECT count(*) FROM template WHERE risk_tier != 'High')
            THEN 'Medium'
        ELSE 'High' END AS new_tier
    FROM numbered
), ranges AS (
    SELECT risk_tier AS new_tier, min(risk_score)::DOUBLE AS lowest, max(risk_score)::DOUBLE AS highest
    FROM template
    GROUP BY risk_tier
)
SELECT score_id, place / size AS rank_pct, new_tier,
    lowest + (highest - lowest) * cume_dist() OVER (PARTITION BY new_tier ORDER BY place) AS calibrated_score
FROM tiered JOIN ranges USING (new_tier)
