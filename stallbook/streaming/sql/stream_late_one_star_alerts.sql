-- One-star reviews of orders delivered more than seven days late.
SELECT DISTINCT order_id, review_id, customer_id,
       epoch(order_delivered_customer_date - order_estimated_delivery_date) / 86400 AS delay_days
FROM order_headers JOIN order_reviews USING (order_id)
WHERE order_status = 'delivered' AND review_score = 1 AND delay_days > 7
