-- DuckDB: the records and distinct orders of each landed orders file.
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
)
SELECT file_path AS source_file, count(*) AS row_count, count(DISTINCT fields[1]) AS order_count
FROM order_lines
GROUP BY file_path
