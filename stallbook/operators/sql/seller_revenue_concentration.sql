-- The share of revenue earned by each tenth of the sellers.
WITH shops AS (
    SELECT coalesce(sum(price), 0) AS revenue, ntile(10) OVER (ORDER BY revenue DESC) AS tenth
    FROM order_items
    WHERE order_id IN (
        SELECT order_id FROM order_headers WHERE order_status NOT IN ('canceled', 'unavailable')
    )
    GROUP BY seller_id
), tenths AS (
    SELECT tenth, count(*) AS seller_count, sum(revenue) AS earned FROM shops GROUP BY ALL
)
SELECT tenth::INT AS decile, seller_count, earned::DOUBLE AS gross_revenue,
       100 * earned / nullif(sum(earned) OVER (), 0) AS revenue_share_pct,
       100 * sum(earned) OVER (ORDER BY tenth) / nullif(sum(earned) OVER (), 0)
           AS cumulative_share_pct
FROM tenths
ORDER BY decile
