-- DuckDB: every sales measure per purchase month and product category.
WITH shop_orders AS (
    SELECT * FROM raw_orders WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY record_no DESC) = 1
),
items AS (
    SELECT * FROM raw_order_items WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY record_no DESC) = 1
)
SELECT
    date_trunc('month', timezone('UTC', order_purchase_timestamp))::DATE AS sales_month,
    nullif(lower(trim(product_category_name, ' ')), '') AS category,
    count(DISTINCT order_id) AS order_count,
    count(DISTINCT customer_id) AS customer_count,
    count(*) AS item_count,
    coalesce(sum(price), 0)::DECIMAL(18, 2) AS gross_revenue,
    coalesce(sum(freight_value), 0)::DECIMAL(18, 2) AS freight_total
FROM items
LEFT JOIN shop_orders USING (order_id)
LEFT JOIN raw_products USING (product_id)
GROUP BY sales_month, category
