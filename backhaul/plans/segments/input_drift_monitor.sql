WITH feed AS (
    SELECT o.*, c.age, c.membership_tier, c.province, p.product_rating, p.category, p.brand,
           date_trunc('month', o.order_date)::DATE AS order_month
    FROM (SELECT DISTINCT * FROM shop_orders WHERE order_date IS NOT NULL) o
    LEFT JOIN shop_customers c USING (customer_id)
    LEFT JOIN shop_products p USING (product_id)
), cells AS (
    SELECT order_month,
           unnest(['age', 'product_rating', 'quantity', 'unit_price', 'total_discount_pct', 'total_amount',
                   'hist_order_count', 'hist_return_rate', 'channel_type', 'payment_method', 'membership_tier',
                   'province', 'category', 'brand']) AS feature,
           unnest([age::DOUBLE, product_rating, quantity, unit_price, total_discount_pct, total_amount,
                   hist_order_count, hist_return_rate]) AS number,
           unnest(list_resize([]::VARCHAR[], 8)
                  || [channel_type, payment_method, membership_tier, province, category, brand]) AS text
    FROM (FROM feed UNION ALL BY NAME FROM order_history)
), counts AS (
    SELECT m.order_month, feature, number, text, number IS NOT NULL OR text IS NOT NULL AS filled,
           count(c.order_month) AS fed, count(*) - count(c.order_month) AS past
    FROM (SELECT DISTINCT order_month FROM feed) m
    JOIN cells c ON c.order_month IS NULL OR c.order_month = m.order_month
    GROUP BY ALL
), gaps AS (
    SELECT *,
           fed / nullif(sum(fed) OVER whole, 0) - past / nullif(sum(past) OVER whole, 0) AS own_gap,
           sum(fed) OVER upto / nullif(sum(fed) OVER whole, 0)
               - sum(past) OVER upto / nullif(sum(past) OVER whole, 0) AS running_gap
    FROM counts
    WINDOW whole AS (PARTITION BY order_month, feature, filled),
           upto AS (PARTITION BY order_month, feature, filled ORDER BY number)
)
SELECT order_month, feature, sum(fed)::BIGINT AS order_count,
       sum(if(filled, 0, fed)) / sum(fed) AS null_share,
       sum(if(filled, 0, past)) / nullif(sum(past), 0) AS history_null_share,
       coalesce(max(abs(running_gap)) FILTER (number IS NOT NULL),
                sum(abs(own_gap)) FILTER (text IS NOT NULL) / 2) AS distance
FROM gaps
GROUP BY ALL
