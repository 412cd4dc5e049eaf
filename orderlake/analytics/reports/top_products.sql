-- The top_n products by revenue in each UTC quarter and category.
WITH order_quarters AS (
    SELECT
        order_id,
        trunc(
            date_from_unix_date(int(floor(unix_seconds(order_purchase_timestamp) / 86400))),
            'quarter'
        ) AS quarter_start
    FROM IDENTIFIER(:silver || '.latest_orders')
    WHERE order_purchase_timestamp IS NOT NULL
),

product_quarters AS (
    SELECT
        quarter_start,
        product_id,
        count(*) AS units_sold,
        CAST(coalesce(sum(price), 0) AS DECIMAL(18, 2)) AS gross_revenue
    FROM IDENTIFIER(:silver || '.latest_order_items')
    JOIN order_quarters USING (order_id)
    GROUP BY quarter_start, product_id
),

-- With the filter on place, each task keeps only its own top rows before the shuffle.
placed AS (
    SELECT
        quarter_start,
        coalesce(category, 'unknown') AS category,
        row_number() OVER (
            PARTITION BY quarter_start, coalesce(category, 'unknown')
            ORDER BY gross_revenue DESC, product_id
        ) AS place,
        product_id,
        units_sold,
        gross_revenue
    FROM product_quarters
    JOIN IDENTIFIER(:silver || '.products') USING (product_id)
)

SELECT * FROM placed WHERE place <= :top_n
