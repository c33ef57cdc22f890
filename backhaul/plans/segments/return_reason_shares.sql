-- Each reason's share of the returns per category and rating group.
WITH returns AS (
    SELECT return_reason, category,
        CASE WHEN product_rating > 5.1 THEN NULL WHEN product_rating > 4.5 THEN 'high'
            WHEN product_rating > 3.5 THEN 'mid' WHEN product_rating > 0 THEN 'low' END AS rating_group
    FROM order_history
    WHERE is_returned = 1 AND return_reason IS NOT NULL
)
SELECT dimension, segment, return_reason, count(*) AS return_count,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY dimension, segment) AS share_pct
FROM returns UNPIVOT (segment FOR dimension IN (category, rating_group))
GROUP BY dimension, segment, return_reason
