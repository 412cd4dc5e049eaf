-- DuckDB: each repeated order id as a copy, progress or a conflict.
SELECT
    order_id,
    count(*) AS record_count,
    count(DISTINCT row(
        customer_id, order_status, order_purchase_timestamp, order_approved_at,
        order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date
    )) AS variant_count,
    list_filter(
        [
            if(count(DISTINCT customer_id) > 1, 'customer_id', NULL),
            if(count(DISTINCT order_purchase_timestamp) > 1, 'order_purchase_timestamp', NULL),
            if(count(DISTINCT order_approved_at) > 1, 'order_approved_at', NULL),
            if(count(DISTINCT order_delivered_carrier_date) > 1,
                'order_delivered_carrier_date', NULL),
            if(count(DISTINCT order_delivered_customer_date) > 1,
                'order_delivered_customer_date', NULL),
            if(count(DISTINCT order_estimated_delivery_date) > 1,
                'order_estimated_delivery_date', NULL)
        ],
        lambda name: name IS NOT NULL
    ) AS conflicting_columns,
    CASE
        WHEN variant_count = 1 THEN 'copy'
        WHEN len(conflicting_columns) > 0 THEN 'conflict'
        ELSE 'progress'
    END AS kind
FROM raw_orders
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING count(*) > 1
