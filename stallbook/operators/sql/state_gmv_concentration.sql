-- Each state's share of sales and its rank on delivery delay.
WITH received AS (SELECT order_id, sum(payment_value) AS paid FROM order_payments GROUP BY ALL),
states AS (
    SELECT customer_state, count(DISTINCT order_id) AS total_orders, sum(paid) AS sales,
           avg(epoch(order_delivered_customer_date - order_estimated_delivery_date) / 86400)
               AS avg_delay_days
    FROM customers JOIN order_headers USING (customer_id) LEFT JOIN received USING (order_id)
    WHERE order_status NOT IN ('canceled', 'unavailable')
    GROUP BY ALL
)
SELECT customer_state, total_orders, sales::DOUBLE AS gmv,
       100 * sales / nullif(sum(sales) OVER (), 0) AS gmv_share_pct, avg_delay_days,
       rank() OVER (ORDER BY round(avg_delay_days, 10) DESC NULLS LAST) AS delay_rank
FROM states
