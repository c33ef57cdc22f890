-- Return rate between the distinct quartile edges of the prior return rate.
WITH orders AS (
    SELECT order_id, is_returned, coalesce(sum(is_returned) OVER earlier / count(*) OVER earlier, 0) AS rate
    FROM order_history
    WINDOW earlier AS (
        PARTITION BY customer_id, if(order_date IS NULL, order_id, NULL)
        ORDER BY order_date, order_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), edges AS (
    SELECT DISTINCT round(unnest(quantile_cont(rate, [0, 0.25, 0.5, 0.75, 1])), 13) AS edge FROM orders
), bands AS (
    SELECT row_number() OVER (ORDER BY edge)::INT AS band_no, edge AS lower_edge,
        lead(edge) OVER (ORDER BY edge) AS upper_edge
    FROM edges
), placed AS (
    SELECT * FROM orders JOIN bands ON round(rate, 13) <= upper_edge
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY band_no) = 1
)
SELECT band_no, lower_edge, upper_edge, count(*) AS order_count, avg(is_returned) AS return_rate
FROM placed
GROUP BY ALL
