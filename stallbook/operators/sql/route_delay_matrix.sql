-- Mean delay per route from seller state to customer state, counting items.
WITH arrivals AS (
    SELECT seller_state, customer_state,
           epoch(order_delivered_customer_date - order_estimated_delivery_date) / 86400 AS delay
    FROM customers JOIN order_headers USING (customer_id)
    JOIN order_items USING (order_id) JOIN sellers USING (seller_id)
    WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
)
SELECT seller_state, customer_state, round(avg(delay)::DECIMAL(38, 9), 1)::DOUBLE AS avg_delay_days
FROM arrivals
GROUP BY ALL
