-- Orders per status.
SELECT order_status, count(*) AS count,
       round((100 * count(*) / (SELECT count(*) FROM order_headers))::DECIMAL(38, 9), 2)::DOUBLE
           AS pct
FROM order_headers
GROUP BY order_status
ORDER BY count DESC, order_status NULLS FIRST
