-- The monthly sales report, recomputed in full from every order's newest state.
WITH newest AS (
    SELECT DISTINCT ON (order_id) * EXCLUDE (update_id, updated_at)
    FROM order_updates
    ORDER BY order_id, updated_at DESC, update_id DESC
), current_orders AS (
    FROM newest UNION ALL FROM order_headers ANTI JOIN newest USING (order_id)
)
SELECT date_trunc('month', order_purchase_timestamp)::DATE AS order_month,
       count(DISTINCT order_id) AS total_orders,
       sum(payment_value)::DOUBLE AS gmv,
       round(avg(payment_value)::DECIMAL(38, 9), 2)::DOUBLE AS avg_order_value,
       sum(freight_value)::DOUBLE AS total_freight
FROM current_orders JOIN order_items USING (order_id) JOIN order_payments USING (order_id)
WHERE order_status NOT IN ('canceled', 'unavailable') AND order_month IS NOT NULL
GROUP BY ALL
