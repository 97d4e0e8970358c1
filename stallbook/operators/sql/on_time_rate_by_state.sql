-- On-time rate of delivered orders per customer state, against 90%.
SELECT customer_state, count(*) AS delivered_orders,
       count(*) FILTER (order_delivered_customer_date <= order_estimated_delivery_date)
           AS on_time_orders,
       100 * on_time_orders / delivered_orders AS on_time_rate_pct,
       10 * on_time_orders < 9 * delivered_orders AS below_target
FROM customers JOIN order_headers USING (customer_id)
WHERE order_status = 'delivered'
GROUP BY customer_state
ORDER BY on_time_rate_pct, customer_state NULLS FIRST
