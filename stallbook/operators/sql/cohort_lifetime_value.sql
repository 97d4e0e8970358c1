-- Retention and accumulated value per first-purchase month and months since.
WITH purchases AS (
    SELECT customer_unique_id, payment_value,
           date_trunc('month', order_purchase_timestamp)::DATE AS order_month,
           min(order_month) OVER (PARTITION BY customer_unique_id) AS cohort_month
    FROM order_headers JOIN customers USING (customer_id) LEFT JOIN order_payments USING (order_id)
    WHERE order_status NOT IN ('canceled', 'unavailable') AND order_month IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_unique_id) AS cohort_size
    FROM purchases GROUP BY ALL
), cells AS (
    SELECT cohort_month, date_diff('month', cohort_month, order_month)::INT AS months_since,
           count(DISTINCT customer_unique_id) AS active_customers,
           coalesce(sum(payment_value), 0) AS paid
    FROM purchases GROUP BY ALL
)
SELECT cohort_month, months_since, cohort_size, active_customers,
       100 * active_customers / cohort_size AS retention_pct, paid::DOUBLE AS revenue,
       sum(paid) OVER (PARTITION BY cohort_month ORDER BY months_since) / cohort_size
           AS value_per_customer
FROM cells JOIN cohorts USING (cohort_month)
