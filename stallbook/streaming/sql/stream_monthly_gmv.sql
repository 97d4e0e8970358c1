-- Payments of valid orders per purchase month and customer state.
SELECT date_trunc('month', order_purchase_timestamp)::DATE AS order_month, customer_state,
       count(*) AS payment_count, sum(payment_value)::DOUBLE AS gmv
FROM order_payments JOIN order_headers USING (order_id) JOIN customers USING (customer_id)
WHERE order_status NOT IN ('canceled', 'unavailable') AND order_month IS NOT NULL
GROUP BY ALL
