-- DuckDB: each file's source by its header, with its records and the values that it gives.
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
    SELECT file_path, record_no,
        ltrim(string_agg(line_text, chr(10) ORDER BY line_no), if(record_no = 1, chr(65279), '')) AS record
    FROM numbered_lines
    GROUP BY file_path, record_no
),
split AS (
    SELECT file_path, row_number() OVER (PARTITION BY file_path ORDER BY record_no) AS place,
        regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS fields
    FROM records WHERE trim(record, ' ') <> ''
),
source_columns AS (
    SELECT table_name[5:] AS source_name, column_name
    FROM information_schema.columns
    WHERE starts_with(table_name, 'raw_') AND table_name NOT IN ('raw_customer_feed', 'raw_web_events')
        AND column_name NOT IN ('record_no', 'batch_no')
),
positions AS (
    SELECT file_path, source_name, list_position(
        list_transform(fields, lambda name: lower(trim(trim(name, '"'), ' '))), column_name
    ) AS position
    FROM split, source_columns WHERE place = 1
),
routes AS (
    SELECT file_path, source_name, list(position) AS positions
    FROM positions
    GROUP BY file_path, source_name
    HAVING 2 * count(position) > count(*)
    QUALIFY count(*) OVER (PARTITION BY file_path) = 1
)
SELECT file_path AS source_file, source_name, count(*) FILTER (place > 1) AS row_count,
    coalesce(sum(len(list_filter(positions, lambda n: fields[n] NOT IN ('', '""'))))
        FILTER (place > 1), 0)::BIGINT AS value_count
FROM (SELECT DISTINCT file_path FROM quote_counts)
LEFT JOIN split USING (file_path)
LEFT JOIN routes USING (file_path)
GROUP BY file_path, source_name
