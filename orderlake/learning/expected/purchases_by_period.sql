-- DuckDB: the products that each customer bought before March 2024, and those bought since.
WITH shop_orders AS (
    SELECT * FROM raw_orders WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY record_no DESC) = 1
),
items AS (
    SELECT * FROM raw_order_items WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY record_no DESC) = 1
)
SELECT DISTINCT
    customer_id,
    product_id,
    timezone('UTC', order_purchase_timestamp)::DATE < DATE '2024-03-01' AS is_earlier
FROM shop_orders
JOIN items USING (order_id)
JOIN raw_products USING (product_id)
WHERE customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
