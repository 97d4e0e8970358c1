-- Volume, value and instalments per payment type.
SELECT payment_type, count(*) AS transaction_count, sum(payment_value)::DOUBLE AS total_value,
       round(avg(payment_value)::DECIMAL(38, 9), 2)::DOUBLE AS avg_value,
       round(avg(payment_installments)::DECIMAL(38, 9), 1)::DOUBLE AS avg_installments,
       round((100 * count(*) / (SELECT count(*) FROM order_payments))::DECIMAL(38, 9), 1)::DOUBLE
           AS pct_of_transactions
FROM order_payments
GROUP BY payment_type
ORDER BY total_value DESC NULLS FIRST, payment_type NULLS FIRST
