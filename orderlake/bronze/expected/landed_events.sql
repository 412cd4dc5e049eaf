-- DuckDB: every delivered event, and the return requests once more, without their file names.
WITH dated AS (SELECT timezone('UTC', received_at)::DATE AS received_date, * FROM raw_web_events)
SELECT 'web_events' AS table_name, * FROM dated
UNION ALL
SELECT 'returns', * FROM dated WHERE lower(trim(event_type, ' ')) = 'return_request'
