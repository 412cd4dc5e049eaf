-- DuckDB: each order's latest record and each record without an id, with failed rules.
WITH kept AS (
    SELECT * FROM raw_orders
    QUALIFY order_id IS NULL OR record_no = max(record_no) OVER (PARTITION BY order_id)
)
SELECT
    o.* EXCLUDE (batch_no) REPLACE (nullif(lower(trim(order_status, ' ')), '') AS order_status),
    list_filter(
        [
            if(order_id IS NULL, 'null_order_id', NULL),
            if(o.customer_id IS NULL, 'null_customer_id', NULL),
            if(o.customer_id IS NOT NULL AND c.customer_id IS NULL, 'orphan_customer_id', NULL),
            if(order_purchase_timestamp IS NULL, 'null_purchase_time', NULL)
        ],
        lambda tag: tag IS NOT NULL
    ) AS failed_rules,
    len(failed_rules) = 0 AS is_valid
FROM kept o
LEFT JOIN (SELECT DISTINCT customer_id FROM raw_customers) c ON o.customer_id = c.customer_id
