-- Known customers' payments per month, next to the mean month.
SELECT *, avg(gmv) OVER () AS average_gmv
FROM (
    SELECT date_trunc('month', order_purchase_timestamp)::DATE AS order_month,
           sum(payment_value)::DOUBLE AS gmv
    FROM order_headers JOIN customers USING (customer_id) LEFT JOIN order_payments USING (order_id)
    WHERE order_month IS NOT NULL
    GROUP BY ALL
)
ORDER BY order_month
