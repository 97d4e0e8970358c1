-- The least-squares line of mean score on mean delay across customer states.
WITH scores AS (SELECT order_id, avg(review_score) AS score FROM order_reviews GROUP BY ALL),
points AS (
    SELECT avg(epoch(order_delivered_customer_date - order_estimated_delivery_date) / 86400) AS x,
           avg(score) AS y
    FROM customers JOIN order_headers USING (customer_id) LEFT JOIN scores USING (order_id)
    GROUP BY customer_state
    HAVING x IS NOT NULL AND y IS NOT NULL
)
SELECT count(*) AS point_count,
       if(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
       if(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept,
       if(min(x) < max(x), regr_r2(y, x), NULL) AS r_squared
FROM points
