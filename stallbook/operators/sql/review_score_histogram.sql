-- Known customers' orders per mean review score.
WITH scores AS (SELECT order_id, avg(review_score) AS score FROM order_reviews GROUP BY ALL)
SELECT round(score::DECIMAL(38, 9), 6)::DOUBLE AS review_score, count(*) AS order_count
FROM customers JOIN order_headers USING (customer_id) LEFT JOIN scores USING (order_id)
GROUP BY ALL
