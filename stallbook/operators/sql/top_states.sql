-- The ten customer states with the most valid, paid orders.
SELECT customer_state, count(DISTINCT order_id) AS total_orders,
       count(DISTINCT customer_unique_id) AS unique_customers,
       round(sum(payment_value))::DOUBLE AS total_gmv,
       round(avg(payment_value)::DECIMAL(38, 9), 2)::DOUBLE AS avg_order_value
FROM order_payments JOIN order_headers USING (order_id) JOIN customers USING (customer_id)
WHERE order_status NOT IN ('canceled', 'unavailable')
GROUP BY ALL
ORDER BY total_orders DESC, customer_state NULLS LAST
LIMIT 10
