-- The period that the dated orders cover.
WITH dated AS (
    SELECT order_purchase_timestamp::DATE AS bought FROM order_headers WHERE bought IS NOT NULL
)
SELECT min(bought) AS earliest_order, max(bought) AS latest_order,
       count(DISTINCT last_day(bought)) AS months_covered, count(*) AS total_orders,
       count(*) FILTER (year(bought) = 2016) AS orders_2016,
       count(*) FILTER (year(bought) = 2017) AS orders_2017,
       count(*) FILTER (year(bought) = 2018) AS orders_2018
FROM dated
