-- DuckDB: the daily sales of the valid orders and items in the landed files.
WITH order_lines AS (
    SELECT
        file_path,
        line_text,
        row_number() OVER (PARTITION BY file_path ORDER BY line_no) AS place,
        list_transform(
            regexp_extract_all(line_text || ',', '("[^"]*"|[^,]*),', 1),
            lambda field: nullif(trim(field, '"'), '')
        ) AS fields
    FROM landing_lines
    WHERE regexp_full_match(file_path, 'orders-[^/]*\.csv') AND trim(line_text, ' ') <> ''
    QUALIFY place > 1
),
item_lines AS (
    SELECT
        file_path,
        line_text,
        row_number() OVER (PARTITION BY file_path ORDER BY line_no) AS place,
        list_transform(
            regexp_extract_all(line_text || ',', '("[^"]*"|[^,]*),', 1),
            lambda field: nullif(trim(field, '"'), '')
        ) AS fields
    FROM landing_lines
    WHERE regexp_full_match(file_path, 'order_items-[^/]*\.csv') AND trim(line_text, ' ') <> ''
    QUALIFY place > 1
),
customer_lines AS (
    SELECT
        file_path,
        line_text,
        row_number() OVER (PARTITION BY file_path ORDER BY line_no) AS place,
        list_transform(
            regexp_extract_all(line_text || ',', '("[^"]*"|[^,]*),', 1),
            lambda field: nullif(trim(field, '"'), '')
        ) AS fields
    FROM landing_lines
    WHERE regexp_full_match(file_path, 'customers-[^/]*\.csv') AND trim(line_text, ' ') <> ''
    QUALIFY place > 1
),
shop_orders AS (
    SELECT
        fields[1] AS order_id,
        fields[2] AS customer_id,
        try_strptime(fields[4], '%Y-%m-%d %H:%M:%S') AS purchased
    FROM order_lines
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY file_path DESC, purchased DESC NULLS LAST, customer_id DESC NULLS LAST
    ) = 1
),
items AS (
    SELECT
        fields[1] AS order_id,
        try_cast(fields[2] AS INT) AS order_item_id,
        try_cast(fields[6] AS DECIMAL(10, 2)) AS price
    FROM item_lines
    WHERE order_item_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id, order_item_id ORDER BY file_path DESC, price DESC NULLS LAST
    ) = 1
)
SELECT
    purchased::DATE AS sales_date,
    count(DISTINCT order_id) AS order_count,
    count(*) AS item_count,
    sum(price)::DECIMAL(18, 2) AS gross_revenue
FROM shop_orders
JOIN items USING (order_id)
WHERE purchased IS NOT NULL AND price >= 0 AND customer_id IN (SELECT fields[1] FROM customer_lines)
GROUP BY sales_date
