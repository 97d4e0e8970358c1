-- The 50 sellers with the most revenue, with their revenue-quality segment.
WITH shops AS (
    SELECT seller_id, seller_state, seller_city,
           count(DISTINCT order_id) AS total_orders,
           count(DISTINCT customer_id) AS unique_customers,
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
), quartiles AS (
    SELECT *, ntile(4) OVER (ORDER BY revenue DESC NULLS FIRST, seller_id) AS by_revenue,
           ntile(4) OVER (ORDER BY avg_review_score DESC NULLS FIRST, seller_id) AS by_score
    FROM shops
), segments(by_revenue, by_score, segment) AS (
    VALUES (1, 1, 'Champion'), (1, 3, 'High Revenue Low Quality'), (3, 1, 'Rising Star'),
           (3, 3, 'At Risk')
)
SELECT rank() OVER (ORDER BY revenue DESC NULLS FIRST) AS revenue_rank, seller_id, seller_state,
       total_orders, unique_customers, revenue::DOUBLE AS gross_revenue, avg_item_price,
       avg_review_score, avg_fulfillment_days, coalesce(segment, 'Average') AS seller_segment
FROM quartiles q
LEFT JOIN segments s ON s.by_revenue = least(q.by_revenue, 3) AND s.by_score = least(q.by_score, 3)
ORDER BY revenue_rank, seller_id
LIMIT 50
