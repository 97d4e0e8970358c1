-- Revenue, share, freight and satisfaction per source category.
WITH sold AS (
    SELECT *, coalesce(product_category_name_english, product_category_name, 'Unknown') AS category
    FROM products LEFT JOIN category_translation USING (product_category_name)
    JOIN order_items USING (product_id) JOIN order_headers USING (order_id)
    LEFT JOIN order_reviews USING (order_id)
    WHERE order_status NOT IN ('canceled', 'unavailable')
)
SELECT category AS category_english, product_category_name AS category_portuguese,
       count(DISTINCT order_id) AS total_orders, count(DISTINCT seller_id) AS unique_sellers,
       sum(price)::DOUBLE AS gross_revenue,
       round(avg(price)::DECIMAL(38, 9), 2)::DOUBLE AS avg_item_price,
       round(avg(freight_value)::DECIMAL(38, 9), 2)::DOUBLE AS avg_freight,
       round(avg(review_score)::DECIMAL(38, 9), 3)::DOUBLE AS avg_review_score,
       round((100 * sum(price) / nullif(sum(sum(price)) OVER (), 0))::DECIMAL(38, 9), 2)::DOUBLE
           AS revenue_share_pct
FROM sold
GROUP BY category, product_category_name
ORDER BY gross_revenue DESC NULLS FIRST, category_english, category_portuguese NULLS FIRST
