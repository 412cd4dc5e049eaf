-- DuckDB: the raw order records that fail a rule, with the rules they fail.
WITH tagged AS (
    SELECT
        record_no,
        order_id,
        batch_no,
        [
            if(order_id IS NULL, 'null_order_id', NULL),
            if(o.customer_id IS NULL, 'null_customer_id', NULL),
            if(count(order_id) OVER (PARTITION BY batch_no, order_id) > 1,
                'duplicate_order_id', NULL),
            if(o.customer_id IS NOT NULL AND c.customer_id IS NULL, 'orphan_customer_id', NULL),
            if(
                lower(trim(order_status, ' ')) NOT IN (
                    'created', 'approved', 'invoiced', 'processing',
                    'shipped', 'delivered', 'canceled', 'unavailable'
                ),
                'unknown_status', NULL
            ),
            if(order_delivered_carrier_date < order_purchase_timestamp,
                'shipped_before_purchase', NULL),
            if(order_delivered_customer_date < order_delivered_carrier_date,
                'delivered_before_shipped', NULL)
        ] AS tags
    FROM raw_orders o
    LEFT JOIN (SELECT DISTINCT customer_id FROM raw_customers) c ON o.customer_id = c.customer_id
)
SELECT record_no, order_id, batch_no, list_filter(tags, lambda tag: tag IS NOT NULL) AS failed_rules
FROM tagged
WHERE len(failed_rules) > 0
