-- The cost per state of paying all freight above a quarter of an item's price.
WITH charges AS (
    SELECT customer_state, price,
           greatest(freight_value - floor(price * 25) * 0.01, 0) AS excess
    FROM customers JOIN order_headers USING (customer_id) JOIN order_items USING (order_id)
    WHERE order_status NOT IN ('canceled', 'unavailable')
      AND price > 0 AND freight_value IS NOT NULL
)
SELECT customer_state, count(*) AS item_count, count(*) FILTER (excess > 0) AS subsidized_items,
       sum(excess)::DOUBLE AS subsidy,
       round((100 * sum(excess) / sum(price))::DECIMAL(38, 9), 2)::DOUBLE AS subsidy_pct_of_revenue
FROM charges
GROUP BY ALL
ORDER BY subsidy DESC, customer_state NULLS FIRST
