-- DuckDB: the records of each orders file that an earlier file has too.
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
compared AS (
    SELECT
        file_path,
        min(file_path) OVER (PARTITION BY list_resize(fields, 8)) < file_path AS is_repeat
    FROM order_lines
)
SELECT
    file_path AS source_file,
    count(*) AS row_count,
    count(*) FILTER (WHERE is_repeat) AS redelivered_rows,
    redelivered_rows = row_count AS adds_nothing
FROM compared
GROUP BY file_path
