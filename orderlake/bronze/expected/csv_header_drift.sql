-- DuckDB: how each landed file's header differs from the columns of its raw table.
WITH declared AS (
    SELECT table_name[5:] AS source_name, list(column_name ORDER BY ordinal_position) AS expected
    FROM information_schema.columns
    WHERE starts_with(table_name, 'raw_')
        AND table_name NOT IN ('raw_customer_feed', 'raw_web_events')
        AND column_name NOT IN ('record_no', 'batch_no')
    GROUP BY table_name
),
headers AS (
    SELECT
        file_path,
        list_transform(
            regexp_extract_all(replace(line_text, chr(65279), '') || ',', '("[^"]*"|[^,]*),', 1),
            lambda name: lower(trim(trim(name, '"'), ' '))
        ) AS header
    FROM landing_lines
    WHERE regexp_full_match(file_path, '[^/]*\.csv')
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY line_no) = 1
)
SELECT
    file_path AS source_file,
    source_name,
    list_filter(expected, lambda name: NOT list_contains(header, name)) AS missing_columns,
    list_filter(header, lambda name: NOT list_contains(expected, name)) AS unexpected_columns,
    list_filter(expected, lambda name, n: list_position(header, name) <> n) AS moved_columns,
    header = expected AS header_ok
FROM headers
JOIN declared ON starts_with(file_path, source_name || '-')
