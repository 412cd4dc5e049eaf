-- DuckDB: each account's latest record, with a standardized address.
WITH customers AS (
    SELECT * FROM raw_customers WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY record_no DESC) = 1
)
SELECT
    customer_id,
    customer_unique_id,
    lpad(nullif(regexp_extract(trim(zip, ' '), '^([0-9]{1,5})(-|$)', 1), ''), 5, '0') AS zip_prefix,
    nullif(trim(regexp_replace(lower(strip_accents(customer_city)), ' +', ' ', 'g'), ' '), '')
        AS city,
    nullif(upper(trim(customer_state, ' ')), '') AS state
FROM (SELECT *, customer_zip_code_prefix AS zip FROM customers)
