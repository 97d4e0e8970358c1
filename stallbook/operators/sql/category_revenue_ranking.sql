-- The 30 categories with the most revenue, with share, ranks and segment.
WITH sold AS (
    SELECT *, coalesce(product_category_name_english, product_category_name, 'Unknown') AS category
    FROM products LEFT JOIN category_translation USING (product_category_name)
    JOIN order_items USING (product_id) JOIN order_headers USING (order_id)
    LEFT JOIN order_reviews USING (order_id)
    WHERE order_status NOT IN ('canceled', 'unavailable')
), ranking AS (
    SELECT rank() OVER (ORDER BY sum(price) DESC NULLS FIRST) AS revenue_rank, category,
           count(DISTINCT order_id) AS total_orders, count(DISTINCT seller_id) AS unique_sellers,
           sum(price)::DOUBLE AS gross_revenue,
           round((100 * sum(price) / nullif(sum(sum(price)) OVER (), 0))::DECIMAL(38, 9), 2)::DOUBLE
               AS revenue_share_pct,
           round(avg(price)::DECIMAL(38, 9), 2)::DOUBLE AS avg_item_price,
           round(avg(review_score)::DECIMAL(38, 9), 2)::DOUBLE AS avg_review_score,
           rank() OVER (ORDER BY count(DISTINCT order_id) DESC) AS volume_rank
    FROM sold
    GROUP BY category
)
SELECT *, if(revenue_rank <= 10,
             if(volume_rank <= 10, 'Star (high revenue + high volume)',
                'Premium (high revenue, lower volume)'),
             if(volume_rank <= 10, 'Mass (high volume, lower revenue)', 'Long tail'))
          AS category_segment
FROM ranking
ORDER BY revenue_rank, category
LIMIT 30
