-- DuckDB: each batch's key problems, and whether its null keys stay within 5%.
WITH judged AS (
    SELECT
        *,
        NOT EXISTS (
            SELECT 1 FROM raw_customers c
            WHERE c.customer_id = o.customer_id AND c.batch_no <= o.batch_no
        ) AS is_orphan
    FROM raw_orders o
)
SELECT
    batch_no,
    count(*) AS row_count,
    count(*) FILTER (WHERE order_id IS NULL) AS null_order_id,
    count(*) FILTER (WHERE customer_id IS NULL) AS null_customer_id,
    count(*) - count(DISTINCT [order_id]) AS duplicate_order_id,
    count(DISTINCT [customer_id]) FILTER (WHERE is_orphan) AS orphan_customer_id,
    (null_order_id + null_customer_id) * 20 <= row_count AS passed
FROM judged
GROUP BY batch_no
