-- DuckDB: the daily sales of the valid orders and items, with files replacing the history.
WITH lines AS (
    SELECT
        file_path,
        split_part(file_path, '-', 1) AS source,
        list_transform(
            regexp_extract_all(line_text || ',', '("[^"]*"|[^,]*),', 1),
            lambda field: nullif(trim(field, '"'), '')
        ) AS fields
    FROM landing_lines
    WHERE regexp_full_match(file_path, '(orders|order_items|customers)-[^/]*\.csv')
        AND trim(line_text, ' ') <> ''
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY line_no) > 1
),
order_records AS (
    SELECT file_path, fields[1] AS order_id, fields[2] AS customer_id,
        try_strptime(fields[4], '%Y-%m-%d %H:%M:%S') AS purchased
    FROM lines WHERE source = 'orders'
    UNION ALL BY NAME
    SELECT record_no, order_id, customer_id, timezone('UTC', order_purchase_timestamp) AS purchased
    FROM raw_orders
),
item_records AS (
    SELECT file_path, fields[1] AS order_id, try_cast(fields[2] AS INT) AS order_item_id,
        try_cast(fields[6] AS DECIMAL(10, 2)) AS price
    FROM lines WHERE source = 'order_items'
    UNION ALL BY NAME
    SELECT record_no, order_id, order_item_id, price FROM raw_order_items
),
shop_orders AS (
    SELECT * FROM order_records
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY file_path DESC, record_no DESC, purchased DESC, customer_id DESC
    ) = 1
),
items AS (
    SELECT * FROM item_records WHERE order_item_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id, order_item_id ORDER BY file_path DESC, record_no DESC, price DESC
    ) = 1
)
SELECT
    purchased::DATE AS sales_date,
    count(DISTINCT order_id) AS order_count,
    count(*) AS item_count,
    sum(price)::DECIMAL(18, 2) AS gross_revenue
FROM shop_orders
JOIN items USING (order_id)
WHERE purchased IS NOT NULL AND price >= 0 AND customer_id IN (
    SELECT fields[1] FROM lines WHERE source = 'customers'
    UNION SELECT customer_id FROM raw_customers
)
GROUP BY sales_date
