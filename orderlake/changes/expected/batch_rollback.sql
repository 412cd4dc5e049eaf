-- DuckDB: the orders that change when batch 3 is withdrawn.
WITH shop_orders AS (
    SELECT * FROM raw_orders WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY record_no DESC) = 1
),
restored AS (
    SELECT * FROM raw_orders WHERE batch_no <> 3
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY record_no DESC) = 1
)
SELECT
    order_id,
    if(r.record_no IS NULL, 'removed', 'restored') AS action,
    o.record_no AS withdrawn_record_no,
    r.record_no AS restored_record_no,
    r.customer_id,
    r.order_status
FROM shop_orders o
LEFT JOIN restored r USING (order_id)
WHERE o.batch_no = 3
