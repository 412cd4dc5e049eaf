-- DuckDB: every product's sales, revenue rank and cumulative share.
WITH items AS (
    SELECT * FROM raw_order_items WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY record_no DESC) = 1
),
counted AS (SELECT * FROM items WHERE price >= 0 AND order_id IN (SELECT order_id FROM raw_orders)),
totals AS (
    SELECT
        product_id,
        count(order_id) AS units_sold,
        count(DISTINCT order_id) AS order_count,
        count(DISTINCT seller_id) AS seller_count,
        coalesce(sum(price), 0)::DECIMAL(18, 2) AS gross_revenue
    FROM raw_products
    LEFT JOIN counted USING (product_id)
    GROUP BY product_id
)
SELECT
    *,
    rank() OVER (ORDER BY gross_revenue DESC) AS revenue_rank,
    (sum(gross_revenue) OVER (ORDER BY gross_revenue DESC))::DOUBLE
        / nullif(sum(gross_revenue) OVER (), 0)::DOUBLE AS cumulative_share
FROM totals
