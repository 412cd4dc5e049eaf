-- DuckDB: the items and payments that arrive before, with and after their order.
WITH arrivals AS (
    SELECT 'raw_order_items' AS source_table, order_id, min(batch_no) AS batch_no
    FROM raw_order_items
    WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
    GROUP BY order_id, order_item_id
    UNION ALL
    SELECT 'raw_order_payments', order_id, min(batch_no)
    FROM raw_order_payments
    WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL
    GROUP BY order_id, payment_sequential
),
order_arrivals AS (SELECT order_id, min(batch_no) AS order_batch FROM raw_orders GROUP BY order_id)
SELECT
    source_table,
    batch_no,
    count(*) AS new_keys,
    count(*) FILTER (WHERE batch_no < order_batch) AS before_order,
    count(*) FILTER (WHERE batch_no = order_batch) AS with_order,
    count(*) FILTER (WHERE batch_no > order_batch) AS after_order,
    count(*) FILTER (WHERE order_batch IS NULL) AS no_order,
    max(batch_no - order_batch) AS max_lag
FROM arrivals
LEFT JOIN order_arrivals USING (order_id)
GROUP BY source_table, batch_no
