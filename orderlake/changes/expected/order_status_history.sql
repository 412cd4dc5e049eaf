-- DuckDB: the runs of equal status among each order's records.
WITH records AS (
    SELECT
        *,
        nullif(lower(trim(order_status, ' ')), '') AS status,
        row_number() OVER (PARTITION BY order_id ORDER BY record_no)
            - row_number() OVER (PARTITION BY order_id, status ORDER BY record_no) AS island
    FROM raw_orders
    WHERE order_id IS NOT NULL AND status IS NOT NULL
),
runs AS (
    SELECT
        order_id,
        status,
        min(record_no) AS first_record,
        count(*) AS record_count,
        arg_min(batch_no, record_no) AS from_batch
    FROM records
    GROUP BY order_id, status, island
)
SELECT
    order_id,
    (row_number() OVER steps)::INT AS step_no,
    status,
    lag(status) OVER steps AS previous_status,
    record_count,
    from_batch,
    lead(from_batch) OVER steps AS to_batch,
    to_batch IS NULL AS is_current
FROM runs
WINDOW steps AS (PARTITION BY order_id ORDER BY first_record)
