-- The one-star rate of very late orders over that of punctual ones.
WITH rated AS (
    SELECT review_score,
           epoch(order_delivered_customer_date - order_estimated_delivery_date) / 86400 AS delay
    FROM order_reviews JOIN order_headers USING (order_id)
    WHERE order_status = 'delivered' AND delay IS NOT NULL
)
SELECT count(*) FILTER (delay <= 0) AS on_time_reviews,
       count(*) FILTER (delay > 7) AS very_late_reviews,
       avg(if(review_score = 1, 100, 0)) FILTER (delay <= 0) AS on_time_one_star_pct,
       avg(if(review_score = 1, 100, 0)) FILTER (delay > 7) AS very_late_one_star_pct,
       very_late_one_star_pct / nullif(on_time_one_star_pct, 0) AS lift
FROM rated
