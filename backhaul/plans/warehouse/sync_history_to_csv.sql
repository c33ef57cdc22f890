-- What a CSV round trip must give back: the table itself, with empty text as null.
SELECT nullif(order_id, '') AS order_id, order_date, nullif(customer_name, '') AS customer_name,
    nullif(province, '') AS province, registration_date, nullif(product_name, '') AS product_name, is_fragile,
    nullif(promo_type, '') AS promo_type, nullif(payment_method, '') AS payment_method, total_discount_pct,
    total_amount, return_date, nullif(return_reason, '') AS return_reason, nullif(shap_values, '') AS shap_values,
    is_returned
FROM order_history
