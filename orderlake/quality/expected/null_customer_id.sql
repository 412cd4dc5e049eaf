-- DuckDB: the raw order records without a customer id.
SELECT count(*) AS null_customer_id FROM raw_orders WHERE customer_id IS NULL
