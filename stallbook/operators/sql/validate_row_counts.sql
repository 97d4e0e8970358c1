-- Each table's row count against that of a complete delivery.
WITH counts(table_name, expected_rows, actual_rows) AS (
    SELECT 'customers', 99441::BIGINT, count(*) FROM customers
    UNION ALL SELECT 'sellers', 3095::BIGINT, count(*) FROM sellers
    UNION ALL SELECT 'products', 32951::BIGINT, count(*) FROM products
    UNION ALL SELECT 'category_translation', 71::BIGINT, count(*) FROM category_translation
    UNION ALL SELECT 'geolocation', 1000163::BIGINT, count(*) FROM geolocation
    UNION ALL SELECT 'order_headers', 99441::BIGINT, count(*) FROM order_headers
    UNION ALL SELECT 'order_items', 112650::BIGINT, count(*) FROM order_items
    UNION ALL SELECT 'order_payments', 103886::BIGINT, count(*) FROM order_payments
    UNION ALL SELECT 'order_reviews', 104719::BIGINT, count(*) FROM order_reviews
)
SELECT *, expected_rows = actual_rows AS count_ok FROM counts
