-- DuckDB: each day's revenue with its trailing week, month to date and prior year.
WITH shop_orders AS (
    SELECT * FROM raw_orders WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY record_no DESC) = 1
),
items AS (
    SELECT * FROM raw_order_items WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY record_no DESC) = 1
),
daily AS (
    SELECT
        timezone('UTC', order_purchase_timestamp)::DATE AS sales_date,
        coalesce(sum(price), 0)::DECIMAL(18, 2) AS gross_revenue
    FROM shop_orders
    JOIN items USING (order_id)
    WHERE sales_date IS NOT NULL
    GROUP BY sales_date
)
SELECT
    d.*,
    (
        SELECT sum(gross_revenue) FROM daily
        WHERE sales_date BETWEEN d.sales_date - 6 AND d.sales_date
    )::DECIMAL(18, 2) AS revenue_7d,
    (
        SELECT sum(gross_revenue) FROM daily
        WHERE sales_date BETWEEN date_trunc('month', d.sales_date) AND d.sales_date
    )::DECIMAL(18, 2) AS revenue_mtd,
    y.gross_revenue AS revenue_prior_year,
    d.gross_revenue::DOUBLE / nullif(y.gross_revenue, 0)::DOUBLE AS growth_factor
FROM daily d
LEFT JOIN daily y ON y.sales_date = d.sales_date - 364
