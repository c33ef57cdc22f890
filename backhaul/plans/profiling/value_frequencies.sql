-- Frequency, share and rank of each code value.
SELECT column_name, code AS value, count(*) AS frequency,
    count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, code) AS value_rank
FROM order_history UNPIVOT (
    code FOR column_name IN (channel_type, payment_method, brand, product_id, risk_tier, return_reason, item_condition))
WHERE NOT (column_name IN ('return_reason', 'item_condition') AND code = 'Not Returned')
GROUP BY column_name, code
