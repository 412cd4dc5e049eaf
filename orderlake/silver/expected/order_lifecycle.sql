-- DuckDB: the durations between each order's steps, and its lateness.
WITH shop_orders AS (
    SELECT * FROM raw_orders WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY record_no DESC) = 1
)
SELECT
    order_id,
    date_sub('second', order_purchase_timestamp, order_approved_at) AS approval_seconds,
    date_sub('second', order_approved_at, order_delivered_carrier_date) AS dispatch_seconds,
    date_sub('second', order_delivered_carrier_date, order_delivered_customer_date)
        AS transit_seconds,
    date_sub('second', order_purchase_timestamp, order_delivered_customer_date) AS delivery_seconds,
    (
        timezone('UTC', order_delivered_customer_date)::DATE
        - timezone('UTC', order_estimated_delivery_date)::DATE
    )::INT AS days_late,
    days_late > 0 AS is_late,
    (approval_seconds < 0 OR dispatch_seconds < 0 OR transit_seconds < 0 OR delivery_seconds < 0)
        IS TRUE AS out_of_order
FROM shop_orders
