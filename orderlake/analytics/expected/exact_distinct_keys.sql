-- DuckDB: the exact distinct orders and customers of each batch and up to it.
SELECT
    b.batch_no,
    count(*) FILTER (WHERE o.batch_no = b.batch_no) AS row_count,
    count(DISTINCT [order_id]) FILTER (WHERE o.batch_no = b.batch_no) AS orders_in_batch,
    count(DISTINCT [customer_id]) FILTER (WHERE o.batch_no = b.batch_no) AS customers_in_batch,
    count(DISTINCT [order_id]) AS orders_to_date,
    count(DISTINCT [customer_id]) AS customers_to_date
FROM (SELECT DISTINCT batch_no FROM raw_orders) b
JOIN raw_orders o ON o.batch_no <= b.batch_no
GROUP BY b.batch_no
