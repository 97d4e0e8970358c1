-- Each established seller's quadrant around the mean revenue and mean score.
WITH shops AS (
    SELECT seller_id, seller_state, seller_city,
           sum(price) AS revenue,
           avg(review_score) AS score,
           round(score::DECIMAL(38, 9), 3)::DOUBLE AS avg_review_score
    FROM order_headers JOIN customers USING (customer_id)
    JOIN order_items USING (order_id) JOIN sellers USING (seller_id)
    LEFT JOIN order_reviews USING (order_id)
    WHERE order_status = 'delivered'
    GROUP BY seller_id, seller_state, seller_city
    HAVING count(DISTINCT order_id) >= 5
), compared AS (
    SELECT seller_id, revenue::DOUBLE AS gross_revenue, avg_review_score,
           avg(revenue) OVER () AS mean_revenue,
           avg(avg_review_score::DECIMAL(8, 3)) OVER () AS mean_score
    FROM shops
)
SELECT *, if(round(gross_revenue - mean_revenue, 9) > 0,
             if(round(avg_review_score - mean_score, 12) >= 0, 'Champion',
                'High Revenue, Low Quality'),
             if(round(avg_review_score - mean_score, 12) >= 0, 'Rising Star', 'At Risk'))
          AS quadrant
FROM compared
