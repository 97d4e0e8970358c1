-- Mean review score of the source categories with more than 500 orders.
WITH sold AS (
    SELECT *, coalesce(product_category_name_english, product_category_name, 'Unknown') AS category
    FROM products LEFT JOIN category_translation USING (product_category_name)
    JOIN order_items USING (product_id) JOIN order_headers USING (order_id)
    LEFT JOIN order_reviews USING (order_id)
    WHERE order_status NOT IN ('canceled', 'unavailable')
), busy AS (
    SELECT category, round(avg(review_score)::DECIMAL(38, 9), 3) AS score
    FROM sold
    GROUP BY category, product_category_name
    HAVING count(DISTINCT order_id) > 500
)
SELECT category AS category_english, avg(score) AS avg_review_score
FROM busy
GROUP BY ALL
ORDER BY avg_review_score NULLS LAST, category_english
