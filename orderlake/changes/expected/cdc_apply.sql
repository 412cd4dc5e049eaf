-- DuckDB: every customer's address or tombstone after the whole change log.
WITH customers AS (
    SELECT * FROM raw_customers WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY record_no DESC) = 1
),
last_changes AS (
    SELECT * FROM raw_customer_feed
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY change_seq DESC) = 1
)
SELECT
    customer_id,
    if(op = 'D', NULL, customer_zip_code_prefix) AS customer_zip_code_prefix,
    if(op = 'D', NULL, customer_city) AS customer_city,
    if(op = 'D', NULL, customer_state) AS customer_state,
    op = 'D' AS is_deleted,
    change_seq AS last_change_seq
FROM last_changes
UNION ALL
SELECT customer_id, customer_zip_code_prefix, customer_city, customer_state, false, NULL
FROM customers
ANTI JOIN last_changes USING (customer_id)
