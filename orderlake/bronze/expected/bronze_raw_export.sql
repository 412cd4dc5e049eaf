-- DuckDB: the rows that each landed source gives its raw table.
WITH quote_counts AS (
    SELECT *, length(line_text) - length(replace(line_text, '"', '')) AS quotes
    FROM landing_lines
    WHERE regexp_full_match(file_path, '[^/]*\.csv')
),
record_starts AS (
    SELECT *, (sum(quotes) OVER (PARTITION BY file_path ORDER BY line_no) - quotes) % 2 = 0
        AS starts
    FROM quote_counts
),
numbered_lines AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY file_path ORDER BY line_no) AS record_no
    FROM record_starts
),
records AS (
    SELECT
        file_path,
        record_no,
        string_agg(line_text, chr(10) ORDER BY line_no) AS record,
        regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS fields
    FROM numbered_lines
    GROUP BY file_path, record_no
),
data_records AS (
    SELECT *, nullif(trim(fields[1], '"'), '') AS first_field
    FROM records
    WHERE trim(record, ' ') <> ''
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY record_no) > 1
),
sources (name, one_row_per_key) AS (
    VALUES ('customers', false), ('geolocation', false), ('orders', false), ('order_items', false),
        ('order_payments', false), ('order_reviews', false), ('products', true), ('sellers', true),
        ('category_translation', true)
)
SELECT
    'raw_' || name AS table_name,
    if(one_row_per_key, count(DISTINCT first_field), count(record)) AS row_count,
    count(record) FILTER (WHERE one_row_per_key AND first_field IS NULL) AS keyless_rows
FROM sources
LEFT JOIN data_records ON starts_with(file_path, name || '-')
GROUP BY name, one_row_per_key
