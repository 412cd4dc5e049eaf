-- DuckDB: the three best-selling products of each quarter and category.
WITH shop_orders AS (
    SELECT * FROM raw_orders WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY record_no DESC) = 1
),
items AS (
    SELECT * FROM raw_order_items WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY record_no DESC) = 1
),
totals AS (
    SELECT
        date_trunc('quarter', timezone('UTC', order_purchase_timestamp))::DATE AS quarter_start,
        coalesce(nullif(lower(trim(product_category_name, ' ')), ''), 'unknown') AS category,
        product_id,
        count(*) AS units_sold,
        coalesce(sum(price), 0)::DECIMAL(18, 2) AS gross_revenue
    FROM items
    JOIN shop_orders USING (order_id)
    JOIN raw_products USING (product_id)
    WHERE order_purchase_timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT
    quarter_start,
    category,
    (row_number() OVER best_first)::INT AS place,
    product_id,
    units_sold,
    gross_revenue
FROM totals
WINDOW best_first AS (PARTITION BY quarter_start, category ORDER BY gross_revenue DESC, product_id)
QUALIFY place <= 3
