-- One wide row per order of a known customer.
WITH received AS (
    SELECT order_id, sum(payment_value) AS paid, max(payment_installments) AS payment_installments,
           string_agg(DISTINCT payment_type, ', ' ORDER BY payment_type) AS payment_type
    FROM order_payments GROUP BY ALL
), baskets AS (
    SELECT order_id, count(*) AS item_count, sum(price) AS goods, sum(freight_value) AS freight
    FROM order_items GROUP BY ALL
), scores AS (SELECT order_id, avg(review_score) AS score FROM order_reviews GROUP BY ALL)
SELECT order_id, order_status, order_purchase_timestamp,
       date_trunc('month', order_purchase_timestamp)::DATE AS order_month,
       date_trunc('week', order_purchase_timestamp)::DATE AS order_week,
       year(order_purchase_timestamp)::INT AS order_year,
       month(order_purchase_timestamp)::INT AS order_month_num,
       dayofweek(order_purchase_timestamp)::INT AS order_day_of_week,
       hour(order_purchase_timestamp)::INT AS order_hour,
       customer_id, customer_unique_id, customer_city, customer_state, customer_zip_code_prefix,
       paid::DOUBLE AS total_payment, payment_installments, payment_type,
       item_count, goods::DOUBLE AS total_price, freight::DOUBLE AS total_freight,
       round((100 * freight / nullif(goods, 0))::DECIMAL(38, 9), 2)::DOUBLE AS freight_pct,
       order_estimated_delivery_date, order_delivered_customer_date,
       epoch(order_delivered_customer_date - order_purchase_timestamp) / 86400
           AS actual_delivery_days,
       epoch(order_estimated_delivery_date - order_purchase_timestamp) / 86400
           AS promised_delivery_days,
       epoch(order_delivered_customer_date - order_estimated_delivery_date) / 86400 AS delay_days,
       if(delay_days <= 0, 'On Time', 'Late') AS delivery_status,
       score AS review_score,
       ['Very Dissatisfied', 'Dissatisfied', 'Neutral', 'Satisfied', 'Very Satisfied']
           [list_position([1, 2, 3, 4, 5]::DOUBLE[], score)] AS review_label
FROM order_headers JOIN customers USING (customer_id)
LEFT JOIN received USING (order_id) LEFT JOIN baskets USING (order_id)
LEFT JOIN scores USING (order_id)
