-- State figures in which each order weighs once.
WITH received AS (SELECT order_id, sum(payment_value) AS paid FROM order_payments GROUP BY ALL),
     scores AS (SELECT order_id, avg(review_score) AS score FROM order_reviews GROUP BY ALL),
     places AS (
         SELECT geolocation_zip_code_prefix AS customer_zip_code_prefix,
                avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng
         FROM geolocation GROUP BY ALL
     )
SELECT customer_state, count(DISTINCT order_id) AS total_orders, sum(paid)::DOUBLE AS total_gmv,
       round(avg(paid)::DECIMAL(38, 9), 2)::DOUBLE AS avg_order_value,
       round(avg(score)::DECIMAL(38, 9), 3)::DOUBLE AS avg_review_score,
       round(avg(epoch(order_delivered_customer_date - order_estimated_delivery_date) / 86400)
           ::DECIMAL(38, 9), 1)::DOUBLE AS avg_delay_days,
       avg(lat) AS state_lat, avg(lng) AS state_lng
FROM customers JOIN order_headers USING (customer_id) JOIN received USING (order_id)
LEFT JOIN scores USING (order_id) LEFT JOIN places USING (customer_zip_code_prefix)
WHERE order_status NOT IN ('canceled', 'unavailable')
GROUP BY ALL
