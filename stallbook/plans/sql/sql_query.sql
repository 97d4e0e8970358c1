-- Valid orders and their payments by weekday and hour of purchase.
SELECT dayofweek(order_purchase_timestamp)::INT AS order_day_of_week,
       hour(order_purchase_timestamp)::INT AS order_hour,
       count(DISTINCT order_id) AS total_orders, sum(payment_value)::DOUBLE AS total_payment
FROM order_headers LEFT JOIN order_payments USING (order_id)
WHERE order_status NOT IN ('canceled', 'unavailable') AND order_hour IS NOT NULL
GROUP BY ALL
