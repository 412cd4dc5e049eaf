-- DuckDB: the raw order records beyond the first of each id.
SELECT count(*) - count(DISTINCT [order_id]) AS duplicate_order_id FROM raw_orders
