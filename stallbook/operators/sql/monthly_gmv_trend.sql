-- Monthly sales over every payment-item combination, with growth and a rolling mean.
WITH months AS (
    SELECT date_trunc('month', order_purchase_timestamp)::DATE AS order_month,
           count(DISTINCT order_id) AS total_orders,
           count(DISTINCT customer_id) AS unique_customers,
           sum(payment_value) AS paid, avg(payment_value) AS mean_paid,
           sum(freight_value) AS freight
    FROM order_headers JOIN order_items USING (order_id) JOIN order_payments USING (order_id)
    WHERE order_status NOT IN ('canceled', 'unavailable') AND order_month IS NOT NULL
    GROUP BY ALL
)
SELECT order_month, total_orders, unique_customers, paid::DOUBLE AS gmv,
       round(mean_paid::DECIMAL(38, 9), 2)::DOUBLE AS avg_order_value,
       round(round((100 * freight / nullif(paid, 0))::DECIMAL(38, 9), 2), 1)::DOUBLE AS freight_pct,
       round((100 * paid / nullif(lag(paid) OVER earlier, 0) - 100)::DECIMAL(38, 9), 1)::DOUBLE
           AS mom_growth_pct,
       round((avg(paid) OVER (earlier ROWS 2 PRECEDING))::DECIMAL(38, 9), 2)::DOUBLE
           AS rolling_3m_avg_gmv
FROM months
WINDOW earlier AS (ORDER BY order_month)
ORDER BY order_month
