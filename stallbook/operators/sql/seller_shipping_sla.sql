-- Missed shipping deadlines per seller, and the lateness and bad reviews with them.
WITH shipments AS (
    SELECT seller_id, order_id, order_delivered_carrier_date > min(shipping_limit_date) AS missed,
           order_delivered_customer_date > order_estimated_delivery_date AS late,
           order_id IN (SELECT order_id FROM order_reviews WHERE review_score = 1) AS panned
    FROM order_items JOIN order_headers USING (order_id)
    WHERE order_status = 'delivered'
    GROUP BY seller_id, order_id, order_delivered_carrier_date, late
)
SELECT seller_id, count(*) AS total_orders, count(*) FILTER (missed) AS missed_orders,
       avg(if(missed, 100, 0)) AS missed_pct, count(*) FILTER (missed AND late) AS missed_and_late,
       count(*) FILTER (missed AND panned) AS missed_and_one_star
FROM shipments
WHERE missed IS NOT NULL
GROUP BY ALL
