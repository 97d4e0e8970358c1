-- The ten categories with the most revenue.
WITH sold AS (
    SELECT *, coalesce(product_category_name_english, product_category_name, 'Unknown') AS category
    FROM products LEFT JOIN category_translation USING (product_category_name)
    JOIN order_items USING (product_id) JOIN order_headers USING (order_id)
    LEFT JOIN order_reviews USING (order_id)
    WHERE order_status NOT IN ('canceled', 'unavailable')
)
SELECT category AS category_english, sum(price)::DOUBLE AS gross_revenue
FROM sold
GROUP BY ALL
ORDER BY gross_revenue DESC NULLS LAST, category_english
LIMIT 10
