-- DuckDB: the number of raw order records.
SELECT count(*) AS row_count FROM raw_orders
