-- People by their number of valid orders.
WITH people AS (
    SELECT count(DISTINCT order_id) AS placed
    FROM order_headers JOIN customers USING (customer_id)
    WHERE order_status NOT IN ('canceled', 'unavailable')
    GROUP BY customer_unique_id
)
SELECT placed AS order_count, count(*) AS customers_with_n_orders,
       round((100 * count(*) / (SELECT count(*) FROM people))::DECIMAL(38, 9), 2)::DOUBLE AS pct
FROM people
GROUP BY placed
ORDER BY placed
