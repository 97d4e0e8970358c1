-- On-time rate and mean delay per purchase month.
WITH arrivals AS (
    SELECT date_trunc('month', order_purchase_timestamp)::DATE AS order_month,
           epoch(order_delivered_customer_date - order_estimated_delivery_date) / 86400 AS delay
    FROM order_headers
    WHERE order_status = 'delivered' AND order_month IS NOT NULL AND delay IS NOT NULL
)
SELECT order_month, count(*) AS delivered_orders, avg(if(delay <= 0, 100, 0)) AS on_time_rate_pct,
       avg(delay) AS avg_delay_days
FROM arrivals
GROUP BY ALL
