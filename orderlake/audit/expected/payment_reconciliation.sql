-- DuckDB: what each order was billed and what was paid for it.
WITH items AS (
    SELECT * FROM raw_order_items WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY record_no DESC) = 1
),
payments AS (
    SELECT * FROM raw_order_payments WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL
    QUALIFY record_no = max(record_no) OVER (PARTITION BY order_id, payment_sequential)
),
known AS (SELECT DISTINCT order_id, true AS is_known FROM raw_orders WHERE order_id IS NOT NULL),
bills AS (
    SELECT order_id, sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS billed
    FROM items
    GROUP BY order_id
),
receipts AS (SELECT order_id, sum(coalesce(payment_value, 0)) AS paid FROM payments GROUP BY 1)
SELECT
    order_id,
    is_known IS NOT NULL AS has_order,
    coalesce(billed, 0)::DECIMAL(18, 2) AS billed_value,
    coalesce(paid, 0)::DECIMAL(18, 2) AS paid_value,
    (paid_value - billed_value)::DECIMAL(18, 2) AS difference,
    CASE
        WHEN NOT has_order THEN 'no_order'
        WHEN billed IS NULL THEN 'no_items'
        WHEN paid IS NULL THEN 'no_payment'
        WHEN difference BETWEEN -0.01 AND 0.01 THEN 'matched'
        WHEN difference > 0 THEN 'overpaid'
        ELSE 'underpaid'
    END AS outcome
FROM known
FULL JOIN bills USING (order_id)
FULL JOIN receipts USING (order_id)
