-- DuckDB: sales by month and state, with all subtotals.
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
sold AS (
    SELECT
        *,
        strftime(timezone('UTC', order_purchase_timestamp), '%Y-%m') AS month_name,
        coalesce(nullif(upper(trim(customer_state, ' ')), ''), 'UNKNOWN') AS state_name
    FROM items
    JOIN shop_orders USING (order_id)
    LEFT JOIN customers USING (customer_id)
    WHERE order_purchase_timestamp IS NOT NULL
)
SELECT
    coalesce(month_name, 'all') AS sales_month,
    coalesce(state_name, 'all') AS state,
    count(DISTINCT order_id) AS order_count,
    count(DISTINCT customer_id) AS customer_count,
    count(*) AS item_count,
    coalesce(sum(price), 0)::DECIMAL(18, 2) AS gross_revenue
FROM sold
GROUP BY CUBE (month_name, state_name)
