-- DuckDB: each order id once, null included.
SELECT DISTINCT order_id FROM raw_orders
