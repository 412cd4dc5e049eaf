-- DuckDB: orders, items and gross revenue per purchase date.
WITH shop_orders AS (
    SELECT * FROM raw_orders WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY record_no DESC) = 1
),
items AS (
    SELECT * FROM raw_order_items WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY record_no DESC) = 1
)
SELECT
    timezone('UTC', order_purchase_timestamp)::DATE AS sales_date,
    count(DISTINCT order_id) AS order_count,
    count(*) AS item_count,
    coalesce(sum(price), 0)::DECIMAL(18, 2) AS gross_revenue
FROM shop_orders
JOIN items USING (order_id)
WHERE sales_date IS NOT NULL
GROUP BY sales_date
