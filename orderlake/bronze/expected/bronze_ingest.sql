-- DuckDB: the files, records and ragged records of each of the nine sources.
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
    SELECT * FROM records WHERE trim(record, ' ') <> ''
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY record_no) > 1
),
sources (name, width) AS (
    VALUES ('customers', 5), ('geolocation', 5), ('orders', 8), ('order_items', 7),
        ('order_payments', 5), ('order_reviews', 7), ('products', 9), ('sellers', 4),
        ('category_translation', 2)
)
SELECT
    if(name = 'category_translation', 'product_category_translation', name) AS table_name,
    count(DISTINCT file_path) AS file_count,
    count(record) AS row_count,
    count(*) FILTER (WHERE len(fields) <> width) AS ragged_count
FROM sources
LEFT JOIN data_records ON starts_with(file_path, name || '-')
GROUP BY name
