-- The monthly bridge from what was paid to the reported sales.
WITH sales AS (
    SELECT date_trunc('month', order_purchase_timestamp)::DATE AS order_month,
           (SELECT coalesce(sum(payment_value), 0) FROM order_payments WHERE order_id = h.order_id)
               AS paid,
           (SELECT count(*) FROM order_items WHERE order_id = h.order_id) AS items
    FROM order_headers h
    WHERE order_status NOT IN ('canceled', 'unavailable') AND order_month IS NOT NULL
)
SELECT order_month, count(*) AS total_orders, sum(paid)::DOUBLE AS paid_gmv,
       sum(paid * items)::DOUBLE AS reported_gmv,
       sum(if(items = 0, paid, 0))::DOUBLE AS omitted_gmv,
       sum(if(items > 1, paid * (items - 1), 0))::DOUBLE AS double_counted_gmv
FROM sales
GROUP BY ALL
