-- DuckDB: the type 2 history of customer addresses.
WITH effective AS (
    SELECT *, [customer_zip_code_prefix, customer_city, customer_state] AS address
    FROM raw_customer_feed
    QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY change_seq DESC) = 1
),
turning_points AS (
    SELECT * FROM effective
    WINDOW in_time AS (PARTITION BY customer_id ORDER BY changed_at)
    QUALIFY op = 'D'
        OR coalesce(lag(op) OVER in_time, 'D') = 'D'
        OR lag(address) OVER in_time IS DISTINCT FROM address
)
SELECT
    customer_id,
    (row_number() OVER (PARTITION BY customer_id ORDER BY changed_at))::INT AS version_no,
    customer_zip_code_prefix,
    customer_city,
    customer_state,
    changed_at AS valid_from,
    valid_to,
    valid_to IS NULL AS is_current
FROM (
    SELECT *, lead(changed_at) OVER (PARTITION BY customer_id ORDER BY changed_at) AS valid_to
    FROM turning_points
)
WHERE op <> 'D'
