-- Valid orders whose payments differ from price plus freight.
WITH billed AS (
    SELECT order_id, sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS due
    FROM order_items GROUP BY ALL
), received AS (
    SELECT order_id, sum(coalesce(payment_value, 0)) AS paid FROM order_payments GROUP BY ALL
)
SELECT order_id, coalesce(due, 0)::DOUBLE AS amount_due, coalesce(paid, 0)::DOUBLE AS amount_paid,
       (coalesce(paid, 0) - coalesce(due, 0))::DOUBLE AS difference,
       CASE WHEN paid IS NULL THEN 'no_payment' WHEN due IS NULL THEN 'no_items'
            WHEN paid > due THEN 'overpaid' ELSE 'underpaid' END AS finding
FROM order_headers LEFT JOIN billed USING (order_id) LEFT JOIN received USING (order_id)
WHERE order_status NOT IN ('canceled', 'unavailable') AND difference <> 0
