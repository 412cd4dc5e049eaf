-- DuckDB: each delivered order's purchase month and seconds to delivery.
WITH shop_orders AS (
    SELECT * FROM raw_orders WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY record_no DESC) = 1
)
SELECT
    strftime(timezone('UTC', order_purchase_timestamp), '%Y-%m') AS purchase_month,
    date_sub('second', order_purchase_timestamp, order_delivered_customer_date) AS delivery_seconds
FROM shop_orders
WHERE order_delivered_customer_date >= order_purchase_timestamp
