-- DuckDB: the four key problems among all raw order records.
SELECT
    count(*) FILTER (WHERE order_id IS NULL) AS null_order_id,
    count(*) FILTER (WHERE o.customer_id IS NULL) AS null_customer_id,
    count(*) - count(DISTINCT [order_id]) AS duplicate_order_id,
    count(DISTINCT [o.customer_id]) FILTER (WHERE c.customer_id IS NULL) AS orphan_customer_id
FROM raw_orders o
LEFT JOIN (SELECT DISTINCT customer_id FROM raw_customers) c ON o.customer_id = c.customer_id
