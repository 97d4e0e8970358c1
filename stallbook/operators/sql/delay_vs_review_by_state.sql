-- Mean delay and mean order score per customer state.
WITH scores AS (SELECT order_id, avg(review_score) AS score FROM order_reviews GROUP BY ALL)
SELECT customer_state,
       avg(epoch(order_delivered_customer_date - order_estimated_delivery_date) / 86400)
           AS avg_delay_days,
       avg(score) AS avg_review_score
FROM customers JOIN order_headers USING (customer_id) LEFT JOIN scores USING (order_id)
GROUP BY ALL
