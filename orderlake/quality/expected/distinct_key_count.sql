-- DuckDB: the number of different order ids, null being one.
SELECT count(*) AS distinct_key_count FROM (SELECT DISTINCT order_id FROM raw_orders)
