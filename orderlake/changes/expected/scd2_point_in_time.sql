-- DuckDB: each order with the customer address in force when it was placed.
WITH shop_orders AS (
    SELECT * FROM raw_orders WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY record_no DESC) = 1
)
SELECT
    order_id,
    o.customer_id,
    order_purchase_timestamp,
    coalesce(op <> 'D', false) AS has_version,
    if(has_version, customer_zip_code_prefix, NULL) AS customer_zip_code_prefix,
    if(has_version, customer_city, NULL) AS customer_city,
    if(has_version, customer_state, NULL) AS customer_state
FROM shop_orders o
LEFT JOIN raw_customer_feed f
    ON o.customer_id = f.customer_id AND changed_at <= order_purchase_timestamp
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_seq DESC) = 1
