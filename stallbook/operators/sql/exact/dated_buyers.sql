-- Recency, frequency and spending per person, over valid, dated orders with a payment.
SELECT customer_unique_id, DATE '2018-10-17' - max(order_purchase_timestamp)::DATE AS recency_days,
       count(DISTINCT order_id) AS frequency, coalesce(sum(payment_value), 0)::DOUBLE AS monetary
FROM order_payments JOIN order_headers USING (order_id) JOIN customers USING (customer_id)
WHERE order_status NOT IN ('canceled', 'unavailable') AND order_purchase_timestamp IS NOT NULL
GROUP BY ALL
