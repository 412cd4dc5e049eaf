-- DuckDB: the live customers at the end of the change log.
WITH last_changes AS (
    SELECT * FROM raw_customer_feed
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY change_seq DESC) = 1
)
SELECT
    customer_id,
    customer_zip_code_prefix,
    customer_city,
    customer_state,
    change_seq AS last_change_seq,
    changed_at AS last_changed_at
FROM last_changes
WHERE op <> 'D'
