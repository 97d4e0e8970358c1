-- Null and repeated values in the eight primary keys.
WITH declared(table_name, key_columns) AS (
    VALUES ('customers', 'customer_id'),
           ('sellers', 'seller_id'),
           ('products', 'product_id'),
           ('category_translation', 'product_category_name'),
           ('order_headers', 'order_id'),
           ('order_items', 'order_id,order_item_id'),
           ('order_payments', 'order_id,payment_sequential'),
           ('order_reviews', 'review_id')
), held(table_name, value) AS (
    SELECT 'customers', customer_id FROM customers
    UNION ALL SELECT 'sellers', seller_id FROM sellers
    UNION ALL SELECT 'products', product_id FROM products
    UNION ALL SELECT 'category_translation', product_category_name FROM category_translation
    UNION ALL SELECT 'order_headers', order_id FROM order_headers
    UNION ALL SELECT 'order_items', order_id || '/' || order_item_id FROM order_items
    UNION ALL SELECT 'order_payments', order_id || '/' || payment_sequential FROM order_payments
    UNION ALL SELECT 'order_reviews', review_id FROM order_reviews
), tallied AS (
    SELECT table_name, value, count(*) AS copies FROM held GROUP BY ALL
)
SELECT table_name, key_columns,
       coalesce(sum(copies) FILTER (value IS NULL), 0)::BIGINT AS null_key_rows,
       count(value) FILTER (copies > 1) AS duplicate_keys,
       coalesce(sum(copies - 1) FILTER (value IS NOT NULL), 0)::BIGINT AS surplus_rows
FROM declared LEFT JOIN tallied USING (table_name)
GROUP BY ALL
