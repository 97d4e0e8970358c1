-- Sales, orders, satisfaction and punctuality over all orders of known customers.
WITH received AS (SELECT order_id, sum(payment_value) AS paid FROM order_payments GROUP BY ALL),
     scores AS (SELECT order_id, avg(review_score) AS score FROM order_reviews GROUP BY ALL)
SELECT sum(paid)::DOUBLE AS total_gmv, count(DISTINCT order_id) AS total_orders,
       round(avg(score)::DECIMAL(38, 9), 1)::DOUBLE AS avg_review_score,
       avg(if(order_delivered_customer_date <= order_estimated_delivery_date, 100, 0))
           AS on_time_rate_pct
FROM order_headers JOIN customers USING (customer_id)
LEFT JOIN received USING (order_id) LEFT JOIN scores USING (order_id)
