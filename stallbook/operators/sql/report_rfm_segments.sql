-- Size and behaviour of each segment, where the best buyers score 1.
WITH people AS (
    SELECT customer_unique_id, max(order_purchase_timestamp) AS latest,
           date_diff('day', latest::DATE, DATE '2018-10-17')::INT AS recency_days,
           count(DISTINCT order_id) AS frequency, sum(payment_value) AS spent
    FROM order_payments JOIN order_headers USING (order_id) JOIN customers USING (customer_id)
    WHERE order_status NOT IN ('canceled', 'unavailable')
    GROUP BY customer_unique_id
), scored AS (
    SELECT *,
           ntile(5) OVER (ORDER BY latest DESC NULLS FIRST, customer_unique_id NULLS FIRST) AS r,
           ntile(5) OVER (ORDER BY frequency DESC, customer_unique_id NULLS FIRST) AS f,
           ntile(5) OVER (ORDER BY spent DESC NULLS FIRST, customer_unique_id NULLS FIRST) AS m
    FROM people
), segmented AS (
    SELECT *, CASE WHEN r >= 4 AND f >= 4 AND m >= 4 THEN 'Champions'
                   WHEN r >= 3 AND f >= 3 THEN 'Loyal Customers'
                   WHEN r >= 4 AND f <= 2 THEN 'Recent Customers'
                   WHEN r <= 2 AND f >= 3 AND m >= 3 THEN 'At Risk'
                   WHEN r <= 2 AND f <= 2 THEN 'Churned'
                   ELSE 'Potential Loyalists' END AS rfm_segment
    FROM scored
)
SELECT rfm_segment, count(*) AS customer_count,
       round(avg(recency_days)::DECIMAL(38, 9), 0)::DOUBLE AS avg_recency_days,
       round(avg(frequency)::DECIMAL(38, 9), 2)::DOUBLE AS avg_frequency,
       round(avg(spent)::DECIMAL(38, 9), 2)::DOUBLE AS avg_monetary
FROM segmented
GROUP BY ALL
ORDER BY avg_monetary DESC NULLS FIRST, rfm_segment
