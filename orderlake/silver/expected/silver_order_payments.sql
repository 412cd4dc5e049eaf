-- DuckDB: the valid payments, each with its share of its order's total.
WITH payments AS (
    SELECT * FROM raw_order_payments WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL
    QUALIFY record_no = max(record_no) OVER (PARTITION BY order_id, payment_sequential)
)
SELECT
    order_id,
    payment_sequential,
    coalesce(nullif(lower(trim(payment_type, ' ')), ''), 'unknown') AS payment_type,
    if(payment_installments >= 1, payment_installments, NULL) AS payment_installments,
    payment_value::DECIMAL(18, 2) AS payment_value,
    (sum(payment_value) OVER (PARTITION BY order_id))::DECIMAL(18, 2) AS order_paid_value,
    payment_value::DOUBLE / nullif(order_paid_value, 0)::DOUBLE AS share_of_order
FROM payments
WHERE payment_value >= 0 AND order_id IN (SELECT order_id FROM raw_orders)
