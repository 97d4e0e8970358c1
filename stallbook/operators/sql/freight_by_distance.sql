-- Freight burden per 500 km of distance, found from the chord between two places.
WITH zips AS (
    SELECT geolocation_zip_code_prefix AS zip,
           radians(avg(geolocation_lat)) AS lat, radians(avg(geolocation_lng)) AS lng
    FROM geolocation
    WHERE geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL
    GROUP BY ALL
), places AS (
    SELECT zip, [cos(lat) * cos(lng), cos(lat) * sin(lng), sin(lat)] AS point FROM zips
), shipments AS (
    SELECT price, freight_value,
           2 * 6371 * asin(list_distance(origin.point, destination.point) / 2) AS km
    FROM customers JOIN order_headers USING (customer_id)
    JOIN order_items USING (order_id) JOIN sellers USING (seller_id)
    LEFT JOIN places origin ON origin.zip = seller_zip_code_prefix
    LEFT JOIN places destination ON destination.zip = customer_zip_code_prefix
    WHERE order_status NOT IN ('canceled', 'unavailable')
)
SELECT (500 * floor(km / 500))::INT AS band_start_km, count(*) AS item_count,
       avg(km) AS avg_distance_km, avg(freight_value) AS avg_freight,
       avg(100 * freight_value / nullif(price, 0)) AS freight_pct_of_price
FROM shipments
GROUP BY ALL
