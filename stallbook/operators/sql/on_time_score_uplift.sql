-- The mean score per state if half of the late orders scored like the punctual ones.
WITH scores AS (SELECT order_id, avg(review_score) AS score FROM order_reviews GROUP BY ALL),
rated AS (
    SELECT customer_state, score,
           order_delivered_customer_date > order_estimated_delivery_date AS late,
           avg(score) FILTER (NOT late) OVER (PARTITION BY customer_state) AS punctual_score
    FROM customers JOIN order_headers USING (customer_id) JOIN scores USING (order_id)
    WHERE order_status = 'delivered' AND late IS NOT NULL AND score IS NOT NULL
)
SELECT customer_state, count(*) AS scored_orders, count(*) FILTER (late) AS late_orders,
       avg(score) AS avg_review_score, avg(score) FILTER (NOT late) AS on_time_score,
       avg(score) FILTER (late) AS late_score,
       avg(if(late, (score + punctual_score) / 2, score)) - avg(score) AS score_uplift
FROM rated
GROUP BY ALL
