-- Review scores per lateness bucket, against the overall mean.
WITH rated AS (
    SELECT review_score,
           epoch(order_delivered_customer_date - order_estimated_delivery_date) / 86400 AS delay
    FROM order_reviews JOIN order_headers USING (order_id)
    WHERE order_status = 'delivered' AND delay IS NOT NULL
)
SELECT CASE WHEN delay <= 0 THEN 'On time or early'
            WHEN delay <= 3 THEN 'Slightly late (1-3 days)'
            WHEN delay <= 7 THEN 'Late (4-7 days)'
            ELSE 'Very late (>7 days)' END AS delivery_bucket,
       count(*) AS order_count,
       round(avg(review_score)::DECIMAL(38, 9), 3)::DOUBLE AS avg_review_score,
       round((avg(review_score) - (FROM rated SELECT avg(review_score)))::DECIMAL(38, 9), 3)::DOUBLE
           AS score_vs_overall_avg,
       round(avg(if(review_score = 1, 100, 0))::DECIMAL(38, 9), 1)::DOUBLE AS pct_1_star,
       round(avg(if(review_score = 5, 100, 0))::DECIMAL(38, 9), 1)::DOUBLE AS pct_5_star
FROM rated
GROUP BY delivery_bucket
ORDER BY avg_review_score DESC NULLS FIRST, delivery_bucket
