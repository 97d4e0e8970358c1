-- One map marker per customer state.
SELECT customer_state, avg(geolocation_lat) AS state_lat, avg(geolocation_lng) AS state_lng,
       sum(payment_value)::DOUBLE AS total_gmv, count(DISTINCT order_id) AS total_orders
FROM customers JOIN order_headers USING (customer_id) JOIN order_payments USING (order_id)
LEFT JOIN order_reviews USING (order_id)
LEFT JOIN geolocation ON geolocation_zip_code_prefix = customer_zip_code_prefix
WHERE order_status NOT IN ('canceled', 'unavailable')
GROUP BY ALL
