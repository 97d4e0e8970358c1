-- Per-order customer ids against the people behind them.
SELECT count(customer_id) AS total_customer_id_rows,
       count(DISTINCT customer_id) AS distinct_customer_ids,
       count(DISTINCT customer_unique_id) AS distinct_unique_customers,
       total_customer_id_rows - distinct_unique_customers AS extra_ids_due_to_repeat_buyers
FROM customers
