-- The label and the five terms of every review that the one-star regression learns from.
WITH arrivals AS (
    SELECT order_id,
           epoch(order_delivered_customer_date - order_purchase_timestamp) / 86400 AS took,
           epoch(order_delivered_customer_date - order_estimated_delivery_date) / 86400 AS delay
    FROM order_headers
    WHERE order_status = 'delivered' AND took IS NOT NULL AND delay IS NOT NULL
)
SELECT review_score = 1 AS one_star, 1 AS intercept, delay > 0 AS late, delay > 7 AS very_late,
       took AS delivery_days,
       (SELECT count(*) FROM order_items WHERE order_id = arrivals.order_id) AS item_count
FROM arrivals JOIN order_reviews USING (order_id)
WHERE review_score BETWEEN 1 AND 5
