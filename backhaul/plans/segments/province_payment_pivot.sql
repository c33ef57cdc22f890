-- Orders and return percentage by province and payment method.
SELECT province,
    count(*) FILTER (payment_method = 'COD') AS cod_orders,
    100 * avg(is_returned) FILTER (payment_method = 'COD') AS cod_return_pct,
    count(*) FILTER (payment_method = 'Credit_Card') AS credit_card_orders,
    100 * avg(is_returned) FILTER (payment_method = 'Credit_Card') AS credit_card_return_pct,
    count(*) FILTER (payment_method = 'Bank_Transfer') AS bank_transfer_orders,
    100 * avg(is_returned) FILTER (payment_method = 'Bank_Transfer') AS bank_transfer_return_pct
FROM order_history
WHERE province IS NOT NULL
GROUP BY province
