-- The fully cleaned export, worked out in exact decimals.
WITH trimmed AS (
    SELECT line_no, regexp_replace(COLUMNS(* EXCLUDE (line_no)), '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g')
    FROM order_export
), cells AS (
    SELECT line_no, nullif(nullif(nullif(COLUMNS(* EXCLUDE (line_no)), ''), 'nan'), 'None') FROM trimmed
), typed AS (
    SELECT line_no, coalesce(order_id, 'Unknown') AS order_id,
        TRY_CAST(regexp_extract(
            COLUMNS('^(order_date|expected_delivery_date|delivery_date)$'),
            '^' || '[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-9]{2}:[0-9]{2})?' || '$') AS TIMESTAMP),
        TRY_CAST(regexp_extract(
            COLUMNS('^(quantity|unit_price|.*_discount_pct|.*_amount|delay_days|is_returned)$'),
            '^' || '-?[0-9]+(\.[0-9]+)?' || '$') AS DECIMAL(19, 6))
    FROM cells
), clipped AS (
    SELECT line_no, order_id, order_date, delay_days,
        floor(epoch(delivery_date - expected_delivery_date) / 86400) AS due_delay,
        round_even(if(quantity < 1, 1, quantity)::DOUBLE, 0)::BIGINT AS quantity,
        if(unit_price < 0.01, 0.01, unit_price) AS unit_price,
        least(least(greatest(tier_discount_pct, 0), 1) + least(greatest(campaign_discount_pct, 0), 1), 1) AS due_pct,
        if(total_discount_pct < 0, 0, if(total_discount_pct > 1, 1, total_discount_pct)) AS pct,
        if(discount_applied_amount < 0, 0, discount_applied_amount) AS discount,
        if(total_amount < 0, 0, total_amount) AS total,
        if(refund_amount < 0, 0, refund_amount) AS refund,
        (is_returned > 0.5)::INT AS label
    FROM typed
), repaired AS (
    SELECT *, if(abs(pct - due_pct) > 0.0001, due_pct, pct) AS new_pct,
        coalesce(unit_price * quantity * new_pct, 0) AS due_discount,
        if(abs(discount - due_discount) > 0.01, due_discount, discount) AS new_discount,
        if(unit_price * quantity < new_discount, 0, unit_price * quantity - new_discount) AS due_total,
        if(abs(total - due_total) > 0.01, due_total, total) AS new_total,
        if(delay_days != due_delay, due_delay, delay_days) AS new_delay
    FROM clipped
)
SELECT order_id, line_no, order_date,
    coalesce(quantity, median(quantity::DOUBLE) OVER ()) AS quantity,
    coalesce(unit_price, median(unit_price::DOUBLE) OVER ()) AS unit_price,
    coalesce(new_pct, median(new_pct::DOUBLE) OVER ()) AS total_discount_pct,
    coalesce(new_discount, median(new_discount::DOUBLE) OVER ()) AS discount_applied_amount,
    coalesce(new_total, median(new_total::DOUBLE) OVER ()) AS total_amount,
    coalesce(new_delay, median(new_delay::DOUBLE) OVER ()) AS delay_days,
    coalesce(refund, if(label = 0, 0, NULL))::DOUBLE AS refund_amount,
    label AS is_returned
FROM repaired
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_date DESC NULLS FIRST, line_no DESC) = 1
