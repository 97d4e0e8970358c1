-- Delivery speed and lateness per customer state, counting items.
WITH arrivals AS (
    SELECT customer_state,
           epoch(order_delivered_customer_date - order_purchase_timestamp) / 86400 AS took,
           epoch(order_delivered_customer_date - order_estimated_delivery_date) / 86400 AS delay
    FROM customers JOIN order_headers USING (customer_id)
    JOIN order_items USING (order_id) JOIN sellers USING (seller_id)
    WHERE order_status = 'delivered' AND delay IS NOT NULL
)
SELECT customer_state, count(*) AS total_delivered,
       round(avg(took)::DECIMAL(38, 9), 1)::DOUBLE AS avg_delivery_days,
       round(avg(delay)::DECIMAL(38, 9), 1)::DOUBLE AS avg_delay_days,
       round(avg(if(delay <= 0, 100, 0))::DECIMAL(38, 9), 1)::DOUBLE AS on_time_rate_pct,
       count(*) FILTER (delay > 0) AS late_orders, count(*) FILTER (delay < 0) AS early_orders,
       count(*) FILTER (delay > 7) AS severely_late_orders,
       round(max(delay)::DECIMAL(38, 9), 0)::DOUBLE AS worst_delay_days
FROM arrivals
GROUP BY ALL
ORDER BY avg_delay_days DESC, customer_state NULLS FIRST
