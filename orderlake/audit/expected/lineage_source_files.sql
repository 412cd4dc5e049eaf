-- DuckDB: each sold item with the files of its winning item, order and customer records.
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
shop_orders AS (
    SELECT file_path AS order_file, fields[1] AS order_id, fields[2] AS customer_id,
        try_strptime(fields[4], '%Y-%m-%d %H:%M:%S') AS purchased
    FROM lines WHERE source = 'orders'
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY file_path DESC, purchased DESC, customer_id DESC
    ) = 1
),
items AS (
    SELECT file_path AS item_file, fields[1] AS order_id, try_cast(fields[2] AS INT) AS order_item_id,
        try_cast(fields[6] AS DECIMAL(10, 2))::DECIMAL(18, 2) AS price
    FROM lines WHERE source = 'order_items' AND order_item_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id, order_item_id ORDER BY file_path DESC, price DESC
    ) = 1
),
accounts AS (
    SELECT fields[1] AS customer_id, max(file_path) AS customer_file
    FROM lines WHERE source = 'customers' GROUP BY customer_id
)
SELECT purchased::DATE AS sales_date, order_id, order_item_id, price,
    item_file, order_file, customer_file
FROM items JOIN shop_orders USING (order_id) JOIN accounts USING (customer_id)
WHERE purchased IS NOT NULL AND price >= 0
