-- Figures and quartiles of every seller with five or more delivered orders.
WITH shops AS (
    SELECT seller_id, seller_state, seller_city,
           count(DISTINCT order_id) AS total_orders,
           count(DISTINCT customer_unique_id) AS unique_customers,
           sum(price) AS revenue,
           round(avg(price)::DECIMAL(38, 9), 2)::DOUBLE AS avg_item_price,
           avg(review_score) AS score,
           round(score::DECIMAL(38, 9), 3)::DOUBLE AS avg_review_score,
           avg(epoch(order_delivered_carrier_date - order_purchase_timestamp) / 86400) AS handling,
           round(handling::DECIMAL(38, 9), 1)::DOUBLE AS avg_fulfillment_days
    FROM order_headers JOIN customers USING (customer_id)
    JOIN order_items USING (order_id) JOIN sellers USING (seller_id)
    LEFT JOIN order_reviews USING (order_id)
    WHERE order_status = 'delivered'
    GROUP BY seller_id, seller_state, seller_city
    HAVING count(DISTINCT order_id) >= 5
)
SELECT seller_id, seller_state, seller_city, total_orders, unique_customers,
       revenue::DOUBLE AS gross_revenue, avg_item_price, avg_review_score, avg_fulfillment_days,
       (ntile(4) OVER (ORDER BY revenue DESC NULLS FIRST, seller_id, seller_state NULLS FIRST,
                                seller_city NULLS FIRST))::INT AS revenue_quartile,
       (ntile(4) OVER (ORDER BY score DESC NULLS FIRST, seller_id, seller_state NULLS FIRST,
                                seller_city NULLS FIRST))::INT AS quality_quartile
FROM shops
