-- Every order in its newest state, with where that state came from.
WITH newest AS (
    SELECT DISTINCT ON (order_id) * EXCLUDE (update_id, updated_at)
    FROM order_updates
    ORDER BY order_id, updated_at DESC, update_id DESC
)
SELECT *, if(order_id IN (SELECT order_id FROM order_headers), 'updated', 'inserted') AS origin
FROM newest
UNION ALL
SELECT *, 'kept' FROM order_headers ANTI JOIN newest USING (order_id)
