-- Rows and values that point to a missing parent, per foreign key.
WITH findings(table_name, column_name, parent_table, orphan_rows, orphan_keys) AS (
    SELECT 'order_headers', 'customer_id', 'customers', count(customer_id),
           count(DISTINCT customer_id)
    FROM order_headers ANTI JOIN customers USING (customer_id)
    UNION ALL
    SELECT 'order_items', 'order_id', 'order_headers', count(order_id),
           count(DISTINCT order_id)
    FROM order_items ANTI JOIN order_headers USING (order_id)
    UNION ALL
    SELECT 'order_items', 'product_id', 'products', count(product_id),
           count(DISTINCT product_id)
    FROM order_items ANTI JOIN products USING (product_id)
    UNION ALL
    SELECT 'order_items', 'seller_id', 'sellers', count(seller_id),
           count(DISTINCT seller_id)
    FROM order_items ANTI JOIN sellers USING (seller_id)
    UNION ALL
    SELECT 'order_payments', 'order_id', 'order_headers', count(order_id),
           count(DISTINCT order_id)
    FROM order_payments ANTI JOIN order_headers USING (order_id)
    UNION ALL
    SELECT 'order_reviews', 'order_id', 'order_headers', count(order_id),
           count(DISTINCT order_id)
    FROM order_reviews ANTI JOIN order_headers USING (order_id)
)
SELECT * FROM findings
