-- DuckDB: the unknown customer ids in the orders, with a likely intended id.
WITH orphans AS (
    SELECT
        customer_id,
        count(*) AS row_count,
        count(DISTINCT order_id) AS order_count,
        min(batch_no) AS first_batch,
        max(batch_no) AS last_batch
    FROM raw_orders o
    WHERE NOT EXISTS (SELECT 1 FROM raw_customers c WHERE c.customer_id = o.customer_id)
    GROUP BY customer_id
)
SELECT
    *,
    (
        SELECT min(c.customer_id) FROM raw_customers c
        WHERE lower(trim(c.customer_id, ' ')) = lower(trim(o.customer_id, ' '))
    ) AS suggested_customer_id
FROM orphans o
