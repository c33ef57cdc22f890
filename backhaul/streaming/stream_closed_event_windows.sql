WITH counted AS (
    SELECT *, date_trunc('week', ts)::TIMESTAMP AS window_start
    FROM events
    WHERE ts IS NOT NULL AND user_id IS NOT NULL
)
SELECT user_id,
       window_start,
       window_start + INTERVAL 7 DAY AS window_end,
       count(*) AS event_count,
       count(*) FILTER (event_type = 'purchase') AS purchase_count,
       0::BIGINT AS late_count -- nothing is late when the whole table is one batch
FROM counted
WHERE window_start + INTERVAL 7 DAY <= (SELECT max(ts) - INTERVAL 1 DAY FROM counted)
GROUP BY ALL
