-- Orders whose times are out of sequence, per pair of steps.
WITH pairs(earlier_column, later_column, checked_orders, violations) AS (
    SELECT 'order_purchase_timestamp', 'order_approved_at', count(bad), count(*) FILTER (bad)
    FROM (SELECT order_approved_at < order_purchase_timestamp AS bad FROM order_headers)
    UNION ALL
    SELECT 'order_approved_at', 'order_delivered_carrier_date', count(bad), count(*) FILTER (bad)
    FROM (SELECT order_delivered_carrier_date < order_approved_at AS bad FROM order_headers)
    UNION ALL
    SELECT 'order_delivered_carrier_date', 'order_delivered_customer_date',
           count(bad), count(*) FILTER (bad)
    FROM (
        SELECT order_delivered_customer_date < order_delivered_carrier_date AS bad
        FROM order_headers
    )
    UNION ALL
    SELECT 'order_purchase_timestamp', 'order_delivered_customer_date',
           count(bad), count(*) FILTER (bad)
    FROM (SELECT order_delivered_customer_date < order_purchase_timestamp AS bad FROM order_headers)
    UNION ALL
    SELECT 'order_purchase_timestamp', 'order_estimated_delivery_date',
           count(bad), count(*) FILTER (bad)
    FROM (SELECT order_estimated_delivery_date < order_purchase_timestamp AS bad FROM order_headers)
)
SELECT * FROM pairs
