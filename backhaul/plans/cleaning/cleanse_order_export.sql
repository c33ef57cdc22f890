-- The lightly cleansed export. round() takes halves away from zero, so halves above an even digit step back.
WITH trimmed AS (
    SELECT line_no, regexp_replace(COLUMNS(* EXCLUDE (line_no)), '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g')
    FROM order_export
), cells AS (
    SELECT line_no, nullif(nullif(nullif(COLUMNS(* EXCLUDE (line_no)), ''), 'nan'), 'None') FROM trimmed
), typed AS (
    SELECT line_no, order_id, return_id, return_reason,
        TRY_CAST(regexp_extract(
            COLUMNS('^(return_date)$'),
            '^' || '[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-9]{2}:[0-9]{2})?' || '$') AS TIMESTAMP),
        TRY_CAST(regexp_extract(
            COLUMNS('^(unit_price|quantity|discount_applied_amount|refund_amount|product_rating|hist_return_rate)$'),
            '^' || '-?[0-9]+(\.[0-9]+)?' || '$') AS DECIMAL(19, 8)),
        TRY_CAST(regexp_extract(
            COLUMNS('^(customer_age_days|hist_order_count|days_since_last_order)$'),
            '^' || '-?[0-9]+(\.[0-9]+)?' || '$') AS DOUBLE)
    FROM cells
), priced AS (
    SELECT *, unit_price * quantity - discount_applied_amount AS total, coalesce(refund_amount, 0) AS refund,
        CASE WHEN product_rating < 1 THEN 1 WHEN product_rating > 5 THEN 5 ELSE product_rating END AS rating,
        CASE WHEN hist_return_rate < 0 THEN 0 WHEN hist_return_rate > 1 THEN 1 ELSE hist_return_rate END AS rate
    FROM typed
    WHERE unit_price > 0
)
SELECT line_no, order_id,
    ((round(total * 100) - if(abs(total * 100 % 2) = 0.5, sign(total), 0)) * 0.01)::DECIMAL(20, 2) AS total_amount,
    ((round(rating * 100) - if(abs(rating * 100 % 2) = 0.5, sign(rating), 0)) * 0.01)::DOUBLE AS product_rating,
    ((round(rate * 10000) - if(abs(rate * 10000 % 2) = 0.5, sign(rate), 0)) * 0.0001)::DOUBLE AS hist_return_rate,
    if(customer_age_days < 0, 0, customer_age_days) AS customer_age_days,
    if(hist_order_count < 0, 0, hist_order_count) AS hist_order_count,
    if(days_since_last_order = 999 OR days_since_last_order < -1, -1, days_since_last_order) AS days_since_last_order,
    coalesce(return_id, 'None') AS return_id, coalesce(return_reason, 'Not Returned') AS return_reason,
    coalesce(strftime(return_date, '%Y-%m-%d %H:%M:%S'), 'Not Returned') AS return_date,
    ((round(refund * 100) - if(abs(refund * 100 % 2) = 0.5, sign(refund), 0)) * 0.01)::DECIMAL(20, 2) AS refund_amount
FROM priced
