-- The actual delivery days of the orders to predict, next to the median of the training orders.
WITH durations AS (
    SELECT *, CASE WHEN order_status = 'delivered'
                   THEN epoch(order_delivered_customer_date - order_purchase_timestamp) / 86400
              END AS actual_days
    FROM order_headers
)
SELECT order_id, actual_days,
       (SELECT median(actual_days) FROM durations
        WHERE greatest(order_purchase_timestamp, order_delivered_customer_date) < '2018-06-01')
           AS training_median
FROM durations
WHERE order_purchase_timestamp >= '2018-06-01'
