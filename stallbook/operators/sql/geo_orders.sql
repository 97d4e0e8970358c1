-- State figures over every combination of payment, review and location point.
SELECT customer_state, count(DISTINCT order_id) AS total_orders,
       sum(payment_value)::DOUBLE AS total_gmv,
       round(avg(payment_value)::DECIMAL(38, 9), 2)::DOUBLE AS avg_order_value,
       round(avg(review_score)::DECIMAL(38, 9), 3)::DOUBLE AS avg_review_score,
       round(avg(epoch(order_delivered_customer_date - order_estimated_delivery_date) / 86400)
           ::DECIMAL(38, 9), 1)::DOUBLE AS avg_delay_days,
       avg(geolocation_lat) AS state_lat, avg(geolocation_lng) AS state_lng
FROM customers JOIN order_headers USING (customer_id) JOIN order_payments USING (order_id)
LEFT JOIN order_reviews USING (order_id)
LEFT JOIN geolocation ON geolocation_zip_code_prefix = customer_zip_code_prefix
WHERE order_status NOT IN ('canceled', 'unavailable')
GROUP BY ALL
