-- Pearson's correlation of delay and review score, per customer state and overall.
WITH rated AS (
    SELECT customer_state, review_score,
           epoch(order_delivered_customer_date - order_estimated_delivery_date) / 86400 AS delay
    FROM customers JOIN order_headers USING (customer_id) JOIN order_reviews USING (order_id)
    WHERE order_status = 'delivered' AND delay IS NOT NULL AND review_score IS NOT NULL
)
SELECT if(grouping(customer_state) = 1, 'all', 'state') AS scope, customer_state,
       count(*) AS review_count, nullif(corr(delay, review_score), 'NaN') AS correlation
FROM rated
GROUP BY ROLLUP (customer_state)
