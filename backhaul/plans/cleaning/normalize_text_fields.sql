-- The export's main text columns trimmed, with their gaps filled and counted.
WITH trimmed AS (
    SELECT line_no, regexp_replace(COLUMNS(* EXCLUDE (line_no)), '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g')
    FROM order_export
), cells AS (
    SELECT line_no, nullif(nullif(nullif(COLUMNS(* EXCLUDE (line_no)), ''), 'nan'), 'None') FROM trimmed
)
SELECT line_no,
    coalesce(order_id, 'Unknown') AS order_id,
    coalesce(customer_name, 'Unknown') AS customer_name,
    coalesce(province, 'Unknown') AS province,
    coalesce(category, 'Unknown') AS category,
    coalesce(payment_method, 'Unknown') AS payment_method,
    coalesce(promo_id, 'NO_PROMO') AS promo_id,
    coalesce(promo_name, 'No_Promotion') AS promo_name,
    coalesce(promo_type, 'No_Promotion') AS promo_type,
    coalesce(return_id, 'NO_RETURN') AS return_id,
    coalesce(return_reason, 'No_Return') AS return_reason,
    coalesce(return_scenario, 'No_Return') AS return_scenario,
    coalesce(item_condition, 'No_Return') AS item_condition,
    coalesce(return_status, 'No_Return') AS return_status,
    coalesce(score_id, 'NO_SCORE') AS score_id,
    coalesce(risk_tier, 'Not_Scored') AS risk_tier,
    coalesce(shap_values, '[]') AS shap_values,
    16 - list_count([
        cells.order_id, cells.customer_name, cells.province, cells.category, cells.payment_method, cells.promo_id,
        cells.promo_name, cells.promo_type, cells.return_id, cells.return_reason, cells.return_scenario,
        cells.item_condition, cells.return_status, cells.score_id, cells.risk_tier, cells.shap_values
    ])::INT AS filled_cells
FROM cells
