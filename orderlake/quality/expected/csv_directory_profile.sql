-- DuckDB: the records, empty lines and header of each top-level CSV file.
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
)
SELECT
    file_path AS file_name,
    count(*) - 1 AS row_count,
    count(*) FILTER (WHERE record = '') AS blank_count,
    len(arg_min(fields, record_no))::INT AS column_count,
    list_transform(
        arg_min(fields, record_no),
        lambda name: if(name LIKE '"%"', replace(name[2:-2], '""', '"'), name)
    ) AS column_names
FROM records
GROUP BY file_path
ORDER BY file_path
