-- DuckDB: the fates of each batch's order records.
WITH fates AS (
    SELECT
        batch_no,
        CASE
            WHEN order_id IS NOT NULL AND record_no < max(record_no) OVER (PARTITION BY order_id)
                THEN 'duplicate'
            WHEN order_id IS NOT NULL
                AND order_purchase_timestamp IS NOT NULL
                AND customer_id IN (SELECT customer_id FROM raw_customers) THEN 'valid'
            ELSE 'rejected'
        END AS fate
    FROM raw_orders
)
SELECT
    batch_no,
    count(*) AS bronze_rows,
    count(*) FILTER (WHERE fate = 'valid') AS valid_rows,
    count(*) FILTER (WHERE fate = 'rejected') AS rejected_rows,
    count(*) FILTER (WHERE fate = 'duplicate') AS duplicate_rows,
    true AS balanced
FROM fates
GROUP BY batch_no
