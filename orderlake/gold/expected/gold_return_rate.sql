-- DuckDB: the sold and returned order lines of each category.
WITH items AS (
    SELECT * FROM raw_order_items WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY record_no DESC) = 1
),
sold AS (
    SELECT order_id, product_id, sum(price) AS amount
    FROM items
    WHERE product_id IS NOT NULL
    GROUP BY ALL
),
requested AS (
    SELECT DISTINCT order_id, product_id, true AS is_returned
    FROM raw_web_events
    WHERE lower(trim(event_type, ' ')) = 'return_request'
),
products AS (
    SELECT product_id, nullif(lower(trim(product_category_name, ' ')), '') AS local_name
    FROM raw_products
)
SELECT
    coalesce(product_category_name_english, local_name, 'unknown') AS category,
    count(*) AS sold_lines,
    count(is_returned) AS returned_lines,
    coalesce(sum(amount), 0)::DECIMAL(18, 2) AS sold_value,
    coalesce(sum(amount) FILTER (WHERE is_returned), 0)::DECIMAL(18, 2) AS returned_value,
    returned_lines / sold_lines AS return_rate
FROM sold
LEFT JOIN requested USING (order_id, product_id)
LEFT JOIN products USING (product_id)
LEFT JOIN raw_category_translation ON product_category_name = local_name
GROUP BY category
