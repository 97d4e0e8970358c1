-- One-time and repeat buyers.
WITH people AS (
    SELECT count(DISTINCT order_id) AS placed
    FROM order_headers JOIN customers USING (customer_id)
    WHERE order_status NOT IN ('canceled', 'unavailable')
    GROUP BY customer_unique_id
)
SELECT count(*) AS total_unique_customers, sum((placed = 1)::INT)::BIGINT AS one_time_buyers,
       sum((placed > 1)::INT)::BIGINT AS repeat_buyers,
       round(avg(if(placed > 1, 100, 0))::DECIMAL(38, 9), 2)::DOUBLE AS repeat_purchase_rate_pct,
       round(avg(placed)::DECIMAL(38, 9), 3)::DOUBLE AS avg_orders_per_customer,
       max(placed) AS max_orders_single_customer
FROM people
