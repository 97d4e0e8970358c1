-- Number and revenue of established sellers per seller state.
WITH shops AS (
    SELECT seller_id, seller_state, seller_city,
           sum(price) AS revenue
    FROM order_headers JOIN customers USING (customer_id)
    JOIN order_items USING (order_id) JOIN sellers USING (seller_id)
    LEFT JOIN order_reviews USING (order_id)
    WHERE order_status = 'delivered'
    GROUP BY seller_id, seller_state, seller_city
    HAVING count(DISTINCT order_id) >= 5
)
SELECT seller_state, count(*) AS seller_count, sum(revenue)::DOUBLE AS gross_revenue
FROM shops
GROUP BY ALL
