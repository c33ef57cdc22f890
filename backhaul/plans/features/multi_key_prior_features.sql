-- Totals over earlier rows with the same keys. An undated order, or one with a null key, is a partition of its own.
WITH orders AS (
    SELECT *, coalesce(total_amount, 0) AS amount, if(order_date IS NULL, order_id, NULL) AS undated FROM order_history
)
SELECT order_id,
    count(*) OVER by_cust AS cust_orders_before,
    coalesce(sum(is_returned) OVER by_cust, 0)::BIGINT AS cust_returns_before,
    coalesce(avg(is_returned) OVER by_cust, 0) AS cust_return_rate_pti,
    coalesce(avg(amount) OVER by_cust, 0) AS cust_avg_amount_before,
    count(*) OVER by_sku AS sku_orders_before,
    coalesce(sum(is_returned) OVER by_sku, 0)::BIGINT AS sku_returns_before,
    coalesce(avg(is_returned) OVER by_sku, 0) AS sku_return_rate_pti,
    coalesce(avg(amount) OVER by_sku, 0) AS sku_avg_amount_before,
    count(*) OVER by_brand AS brand_orders_before,
    coalesce(sum(is_returned) OVER by_brand, 0)::BIGINT AS brand_returns_before,
    coalesce(avg(is_returned) OVER by_brand, 0) AS brand_return_rate_pti,
    coalesce(avg(amount) OVER by_brand, 0) AS brand_avg_amount_before,
    count(*) OVER by_cat AS cat_orders_before,
    coalesce(sum(is_returned) OVER by_cat, 0)::BIGINT AS cat_returns_before,
    coalesce(avg(is_returned) OVER by_cat, 0) AS cat_return_rate_pti,
    coalesce(avg(amount) OVER by_cat, 0) AS cat_avg_amount_before,
    count(*) OVER by_province AS province_orders_before,
    coalesce(sum(is_returned) OVER by_province, 0)::BIGINT AS province_returns_before,
    coalesce(avg(is_returned) OVER by_province, 0) AS province_return_rate_pti,
    coalesce(avg(amount) OVER by_province, 0) AS province_avg_amount_before,
    count(*) OVER by_pay AS pay_orders_before,
    coalesce(sum(is_returned) OVER by_pay, 0)::BIGINT AS pay_returns_before,
    coalesce(avg(is_returned) OVER by_pay, 0) AS pay_return_rate_pti,
    coalesce(avg(amount) OVER by_pay, 0) AS pay_avg_amount_before,
    count(*) OVER by_channel AS channel_orders_before,
    coalesce(sum(is_returned) OVER by_channel, 0)::BIGINT AS channel_returns_before,
    coalesce(avg(is_returned) OVER by_channel, 0) AS channel_return_rate_pti,
    coalesce(avg(amount) OVER by_channel, 0) AS channel_avg_amount_before,
    count(*) OVER by_courier AS courier_orders_before,
    coalesce(sum(is_returned) OVER by_courier, 0)::BIGINT AS courier_returns_before,
    coalesce(avg(is_returned) OVER by_courier, 0) AS courier_return_rate_pti,
    coalesce(avg(amount) OVER by_courier, 0) AS courier_avg_amount_before,
    count(*) OVER by_cat_pay AS cat_pay_orders_before,
    coalesce(sum(is_returned) OVER by_cat_pay, 0)::BIGINT AS cat_pay_returns_before,
    coalesce(avg(is_returned) OVER by_cat_pay, 0) AS cat_pay_return_rate_pti,
    coalesce(avg(amount) OVER by_cat_pay, 0) AS cat_pay_avg_amount_before,
    count(*) OVER by_cat_channel AS cat_channel_orders_before,
    coalesce(sum(is_returned) OVER by_cat_channel, 0)::BIGINT AS cat_channel_returns_before,
    coalesce(avg(is_returned) OVER by_cat_channel, 0) AS cat_channel_return_rate_pti,
    coalesce(avg(amount) OVER by_cat_channel, 0) AS cat_channel_avg_amount_before,
    count(*) OVER by_brand_channel AS brand_channel_orders_before,
    coalesce(sum(is_returned) OVER by_brand_channel, 0)::BIGINT AS brand_channel_returns_before,
    coalesce(avg(is_returned) OVER by_brand_channel, 0) AS brand_channel_return_rate_pti,
    coalesce(avg(amount) OVER by_brand_channel, 0) AS brand_channel_avg_amount_before,
    count(*) OVER by_courier_province AS courier_province_orders_before,
    coalesce(sum(is_returned) OVER by_courier_province, 0)::BIGINT AS courier_province_returns_before,
    coalesce(avg(is_returned) OVER by_courier_province, 0) AS courier_province_return_rate_pti,
    coalesce(avg(amount) OVER by_courier_province, 0) AS courier_province_avg_amount_before
FROM orders
WINDOW
    by_cust AS (
        PARTITION BY customer_id, if(customer_id IS NULL, order_id, undated)
        ORDER BY order_date, order_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
    by_sku AS (
        PARTITION BY product_id, if(product_id IS NULL, order_id, undated)
        ORDER BY order_date, order_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
    by_brand AS (
        PARTITION BY brand, if(brand IS NULL, order_id, undated)
        ORDER BY order_date, order_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
    by_cat AS (
        PARTITION BY category, if(category IS NULL, order_id, undated)
        ORDER BY order_date, order_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
    by_province AS (
        PARTITION BY province, if(province IS NULL, order_id, undated)
        ORDER BY order_date, order_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
    by_pay AS (
        PARTITION BY payment_method, if(payment_method IS NULL, order_id, undated)
        ORDER BY order_date, order_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
    by_channel AS (
        PARTITION BY channel_type, if(channel_type IS NULL, order_id, undated)
        ORDER BY order_date, order_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
    by_courier AS (
        PARTITION BY courier_name, if(courier_name IS NULL, order_id, undated)
        ORDER BY order_date, order_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
    by_cat_pay AS (
        PARTITION BY category, payment_method, if(category IS NULL OR payment_method IS NULL, order_id, undated)
        ORDER BY order_date, order_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
    by_cat_channel AS (
        PARTITION BY category, channel_type, if(category IS NULL OR channel_type IS NULL, order_id, undated)
        ORDER BY order_date, order_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
    by_brand_channel AS (
        PARTITION BY brand, channel_type, if(brand IS NULL OR channel_type IS NULL, order_id, undated)
        ORDER BY order_date, order_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
    by_courier_province AS (
        PARTITION BY courier_name, province, if(courier_name IS NULL OR province IS NULL, order_id, undated)
        ORDER BY order_date, order_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
