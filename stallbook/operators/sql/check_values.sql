-- Breaches of the NOT NULL rules and of the review score range.
WITH gaps AS (
    SELECT 'customers' AS table_name,
           count(*) - count(COLUMNS(* EXCLUDE (customer_city)))
    FROM customers
    UNION ALL BY NAME
    SELECT 'sellers' AS table_name,
           count(*) - count(COLUMNS(['seller_id']))
    FROM sellers
    UNION ALL BY NAME
    SELECT 'products' AS table_name,
           count(*) - count(COLUMNS(['product_id']))
    FROM products
    UNION ALL BY NAME
    SELECT 'category_translation' AS table_name,
           count(*) - count(COLUMNS(*))
    FROM category_translation
    UNION ALL BY NAME
    SELECT 'geolocation' AS table_name,
           count(*) - count(COLUMNS(* EXCLUDE (geolocation_city)))
    FROM geolocation
    UNION ALL BY NAME
    SELECT 'order_headers' AS table_name,
           count(*) - count(COLUMNS(['order_id', 'customer_id', 'order_status']))
    FROM order_headers
    UNION ALL BY NAME
    SELECT 'order_items' AS table_name,
           count(*) - count(COLUMNS(* EXCLUDE (shipping_limit_date)))
    FROM order_items
    UNION ALL BY NAME
    SELECT 'order_payments' AS table_name,
           count(*) - count(COLUMNS(* EXCLUDE (payment_installments)))
    FROM order_payments
    UNION ALL BY NAME
    SELECT 'order_reviews' AS table_name,
           count(*) - count(COLUMNS(['review_id', 'order_id', 'review_score']))
    FROM order_reviews
)
SELECT table_name, name AS column_name, 'not_null' AS rule, value AS violations
FROM (UNPIVOT gaps ON COLUMNS(* EXCLUDE (table_name)))
UNION ALL
SELECT 'order_reviews', 'review_score', 'range', count(*)
FROM order_reviews
WHERE review_score < 1 OR review_score > 5
