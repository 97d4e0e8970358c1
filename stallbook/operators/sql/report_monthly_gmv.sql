-- Orders, sales and freight per month, over every payment-item combination.
SELECT date_trunc('month', order_purchase_timestamp)::DATE AS order_month,
       count(DISTINCT order_id) AS total_orders,
       sum(payment_value)::DOUBLE AS gmv,
       round(avg(payment_value)::DECIMAL(38, 9), 2)::DOUBLE AS avg_order_value,
       sum(freight_value)::DOUBLE AS total_freight
FROM order_headers JOIN order_items USING (order_id) JOIN order_payments USING (order_id)
WHERE order_status NOT IN ('canceled', 'unavailable') AND order_month IS NOT NULL
GROUP BY ALL
ORDER BY order_month
