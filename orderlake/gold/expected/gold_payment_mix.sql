-- DuckDB: the payments of each purchase month and payment type.
WITH shop_orders AS (
    SELECT * FROM raw_orders WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY record_no DESC) = 1
),
payments AS (
    SELECT * FROM raw_order_payments WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL
    QUALIFY record_no = max(record_no) OVER (PARTITION BY order_id, payment_sequential)
),
mix AS (
    SELECT
        date_trunc('month', timezone('UTC', order_purchase_timestamp))::DATE AS purchase_month,
        coalesce(nullif(lower(trim(payment_type, ' ')), ''), 'unknown') AS payment_type,
        count(*) AS payment_count,
        count(DISTINCT order_id) AS order_count,
        coalesce(sum(payment_value), 0)::DECIMAL(18, 2) AS paid_value,
        avg(payment_installments) FILTER (WHERE payment_installments >= 1) AS avg_installments
    FROM payments
    JOIN shop_orders USING (order_id)
    WHERE order_purchase_timestamp IS NOT NULL
    GROUP BY 1, 2
)
SELECT
    *,
    paid_value::DOUBLE / nullif(sum(paid_value) OVER (PARTITION BY purchase_month), 0)::DOUBLE
        AS value_share
FROM mix
