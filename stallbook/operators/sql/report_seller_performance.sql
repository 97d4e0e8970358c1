-- The 50 sellers with the most revenue among those with ten or more delivered orders.
WITH shops AS (
    SELECT seller_id, seller_state, seller_city,
           count(DISTINCT order_id) AS total_orders,
           sum(price) AS revenue,
           round(avg(price)::DECIMAL(38, 9), 2)::DOUBLE AS avg_item_price,
           avg(review_score) AS score,
           round(score::DECIMAL(38, 9), 3)::DOUBLE AS avg_review_score,
           avg(epoch(order_delivered_carrier_date - order_purchase_timestamp) / 86400) AS handling,
           round(handling::DECIMAL(38, 9), 1)::DOUBLE AS avg_fulfillment_days
    FROM order_headers
    JOIN order_items USING (order_id) JOIN sellers USING (seller_id)
    LEFT JOIN order_reviews USING (order_id)
    WHERE order_status = 'delivered'
    GROUP BY seller_id, seller_state, seller_city
    HAVING count(DISTINCT order_id) >= 10
)
SELECT seller_id, seller_state, total_orders, revenue::DOUBLE AS gross_revenue, avg_item_price,
       avg_review_score, avg_fulfillment_days
FROM shops
ORDER BY revenue DESC NULLS FIRST, seller_id
LIMIT 50
