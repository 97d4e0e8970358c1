-- All delivery times in days of each customer state, in ascending order.
WITH arrivals AS (
    SELECT customer_state,
           epoch(order_delivered_customer_date - order_purchase_timestamp) / 86400 AS took
    FROM order_headers JOIN customers USING (customer_id)
    WHERE order_status = 'delivered' AND took IS NOT NULL
)
SELECT customer_state, list(took ORDER BY took) AS durations FROM arrivals GROUP BY ALL
