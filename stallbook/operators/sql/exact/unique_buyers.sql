-- Orders and distinct buyers per state and month, with totals.
WITH purchases AS (
    SELECT customer_state, customer_unique_id,
           date_trunc('month', order_purchase_timestamp)::DATE AS order_month
    FROM order_headers JOIN customers USING (customer_id)
    WHERE order_status NOT IN ('canceled', 'unavailable') AND order_month IS NOT NULL
)
SELECT ['state_month', 'state', 'month', 'all'][grouping(customer_state, order_month) + 1] AS scope,
       customer_state, order_month, count(*) AS total_orders,
       count(DISTINCT customer_unique_id) AS buyers
FROM purchases
GROUP BY CUBE (customer_state, order_month)
HAVING total_orders > 0
