-- DuckDB: the raw order records without an order id.
SELECT count(*) AS null_order_id FROM raw_orders WHERE order_id IS NULL
