-- DuckDB: the records behind each sales date, by source table and batch.
WITH shop_orders AS (
    SELECT * FROM raw_orders WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY record_no DESC) = 1
),
items AS (
    SELECT * FROM raw_order_items WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY record_no DESC) = 1
),
dated AS (
    SELECT *, timezone('UTC', order_purchase_timestamp)::DATE AS sales_date
    FROM shop_orders
    WHERE sales_date IS NOT NULL
),
contributions (sales_date, source_table, batch_no, record_no, amount) AS (
    SELECT sales_date, 'raw_order_items', items.batch_no, items.record_no, coalesce(price, 0)
    FROM items JOIN dated USING (order_id)
    UNION ALL
    SELECT sales_date, 'raw_orders', batch_no, record_no, NULL
    FROM dated SEMI JOIN items USING (order_id)
)
SELECT
    sales_date,
    source_table,
    batch_no,
    count(*) AS row_count,
    min(record_no) AS first_record_no,
    max(record_no) AS last_record_no,
    sum(amount)::DECIMAL(18, 2) AS revenue
FROM contributions
GROUP BY ALL
