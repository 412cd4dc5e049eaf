-- DuckDB: each order id with its order and the total of its payments.
WITH shop_orders AS (
    SELECT * FROM raw_orders WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY record_no DESC) = 1
),
payments AS (
    SELECT * FROM raw_order_payments WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL
    QUALIFY record_no = max(record_no) OVER (PARTITION BY order_id, payment_sequential)
),
paid AS (SELECT order_id, count(*) AS parts, sum(payment_value) AS amount FROM payments GROUP BY 1)
SELECT
    order_id,
    customer_id,
    order_purchase_timestamp,
    coalesce(parts, 0) AS payment_count,
    coalesce(amount, 0)::DECIMAL(18, 2) AS paid_value,
    CASE
        WHEN parts IS NULL THEN 'awaiting_payment'
        WHEN record_no IS NULL THEN 'awaiting_order'
        ELSE 'paid'
    END AS match_state
FROM shop_orders
FULL JOIN paid USING (order_id)
