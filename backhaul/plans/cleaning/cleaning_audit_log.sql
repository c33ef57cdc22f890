-- Defective cells per kind of defect and column, and lines that repeat an order.
WITH ranges(column_name, lowest, highest) AS (
    VALUES
        ('age', 18, 90), ('customer_age_days', 0, NULL), ('product_rating', 1, 5), ('avg_delivery_days', 0.1, 30),
        ('damage_rate', 0, 1), ('promo_discount_rate', 0, 1), ('quantity', 1, NULL), ('unit_price', 0.01, NULL),
        ('tier_discount_pct', 0, 1), ('campaign_discount_pct', 0, 1), ('total_discount_pct', 0, 1),
        ('discount_applied_amount', 0, NULL), ('total_amount', 0, NULL), ('delivery_time_expected_days', 1, NULL),
        ('delivery_days', 0, NULL), ('delay_days', NULL, NULL), ('is_repurchased_item', 0, 1),
        ('order_hour', 0, 23), ('days_since_last_order', -1, NULL), ('hist_order_count', 0, NULL),
        ('hist_return_rate', 0, 1), ('refund_amount', 0, NULL), ('risk_score', 0, 1), ('is_returned', 0, 1)
), cells AS (
    SELECT column_name, delivered, lowest, highest,
        CASE WHEN ranges.column_name IS NOT NULL THEN 'number'
            WHEN ends_with(column_name, '_date') OR column_name = 'scored_at' THEN 'date' ELSE 'text' END AS kind,
        regexp_replace(delivered, '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g') AS trimmed,
        if(trimmed IN ('', 'nan', 'None'), NULL, trimmed) AS cell,
        if(regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?'), TRY_CAST(cell AS DOUBLE), NULL) AS as_number,
        if(regexp_full_match(cell, '[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-9]{2}:[0-9]{2})?'),
            TRY_CAST(cell AS TIMESTAMP), NULL) AS as_date
    FROM order_export UNPIVOT INCLUDE NULLS (delivered FOR column_name IN (COLUMNS(* EXCLUDE (line_no))))
    LEFT JOIN ranges USING (column_name)
), audit AS (
    SELECT CASE WHEN cell IS NULL THEN 'blank_text'
            WHEN kind = 'date' AND as_date IS NULL THEN 'bad_date'
            WHEN kind = 'number' AND as_number IS NULL THEN 'bad_number'
            WHEN as_number < lowest THEN 'below_range'
            WHEN as_number > highest THEN 'above_range' END AS step,
        column_name, count(*) AS rows_affected
    FROM cells
    WHERE delivered IS NOT NULL
    GROUP BY ALL
    UNION ALL
    SELECT 'repeated_order', 'order_id', count(*) - count(DISTINCT coalesce(cell, ''))
    FROM cells
    WHERE column_name = 'order_id'
)
SELECT * FROM audit WHERE step IS NOT NULL AND rows_affected > 0
