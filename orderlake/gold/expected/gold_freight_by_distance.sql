-- DuckDB: items and freight per 250 km between seller and customer.
WITH shop_orders AS (
    SELECT * FROM raw_orders WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY record_no DESC) = 1
),
items AS (
    SELECT * FROM raw_order_items WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY record_no DESC) = 1
),
customers AS (
    SELECT * FROM raw_customers WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY record_no DESC) = 1
),
places AS (
    SELECT
        geolocation_zip_code_prefix AS zip,
        radians(median(geolocation_lat)) AS lat,
        radians(median(geolocation_lng)) AS lng
    FROM raw_geolocation
    WHERE geolocation_lat BETWEEN -90 AND 90
        AND geolocation_lng BETWEEN -180 AND 180
        AND (geolocation_lat <> 0 OR geolocation_lng <> 0)
    GROUP BY zip
),
trips AS (
    SELECT
        freight_value,
        2 * 6371 * asin(sqrt(
            sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lng - a.lng) / 2) ** 2
        )) AS km
    FROM items
    LEFT JOIN shop_orders USING (order_id)
    LEFT JOIN customers USING (customer_id)
    LEFT JOIN raw_sellers USING (seller_id)
    LEFT JOIN places a ON a.zip = seller_zip_code_prefix
    LEFT JOIN places b ON b.zip = customer_zip_code_prefix
)
SELECT
    coalesce(floor(km / 250) * 250, -1)::INT AS band_km,
    count(*) AS item_count,
    avg(km) AS avg_km,
    coalesce(sum(freight_value), 0)::DECIMAL(18, 2) AS freight_total,
    avg(freight_value)::DOUBLE AS avg_freight
FROM trips
GROUP BY band_km
