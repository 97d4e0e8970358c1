-- Freight as a share of item price per customer state, with a band.
WITH charges AS (
    SELECT customer_state, order_id, price, freight_value,
           freight_value / nullif(price, 0) AS burden
    FROM customers JOIN order_headers USING (customer_id) JOIN order_items USING (order_id)
    WHERE order_status NOT IN ('canceled', 'unavailable')
)
SELECT customer_state, count(DISTINCT order_id) AS total_orders,
       round(avg(price)::DECIMAL(38, 9), 2)::DOUBLE AS avg_item_price,
       round(avg(freight_value)::DECIMAL(38, 9), 2)::DOUBLE AS avg_freight,
       round(avg(100 * burden)::DECIMAL(38, 9), 1)::DOUBLE AS freight_pct_of_price,
       sum(freight_value)::DOUBLE AS total_freight_revenue,
       CASE WHEN round(avg(burden), 10) > 0.25 THEN 'High freight burden (>25% of price)'
            WHEN round(avg(burden), 10) > 0.15 THEN 'Moderate freight burden'
            ELSE 'Efficient freight (<15% of price)' END AS freight_efficiency
FROM charges
GROUP BY ALL
ORDER BY freight_pct_of_price DESC NULLS FIRST, customer_state NULLS FIRST
