-- The 30 categories with the most revenue.
WITH sold AS (
    SELECT *, coalesce(product_category_name_english, product_category_name, 'Unknown') AS category
    FROM products LEFT JOIN category_translation USING (product_category_name)
    JOIN order_items USING (product_id) JOIN order_headers USING (order_id)
    LEFT JOIN order_reviews USING (order_id)
    WHERE order_status NOT IN ('canceled', 'unavailable')
)
SELECT category, count(DISTINCT order_id) AS total_orders, sum(price)::DOUBLE AS gross_revenue,
       round(avg(price)::DECIMAL(38, 9), 2)::DOUBLE AS avg_price,
       round(avg(review_score)::DECIMAL(38, 9), 2)::DOUBLE AS avg_review_score
FROM sold
GROUP BY ALL
ORDER BY gross_revenue DESC NULLS FIRST, category
LIMIT 30
