-- DuckDB: the four key problems of each landed orders file.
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
files AS (
    SELECT DISTINCT file_path FROM landing_lines
    WHERE regexp_full_match(file_path, 'orders-[^/]*\.csv')
),
counts AS (
    SELECT
        file_path,
        count(*) AS row_count,
        count(*) FILTER (WHERE fields[1] IS NULL) AS null_order_id,
        count(*) FILTER (WHERE fields[2] IS NULL) AS null_customer_id,
        count(*) - count(DISTINCT [fields[1]]) AS duplicate_order_id,
        count(DISTINCT [fields[2]]) FILTER (WHERE known IS NULL) AS orphan_customer_id
    FROM order_lines
    LEFT JOIN (SELECT DISTINCT fields[1] AS known FROM customer_lines) ON known = fields[2]
    GROUP BY file_path
)
SELECT
    file_path AS source_file,
    coalesce(row_count, 0) AS row_count,
    coalesce(null_order_id, 0) AS null_order_id,
    coalesce(null_customer_id, 0) AS null_customer_id,
    coalesce(duplicate_order_id, 0) AS duplicate_order_id,
    coalesce(orphan_customer_id, 0) AS orphan_customer_id
FROM files
LEFT JOIN counts USING (file_path)
