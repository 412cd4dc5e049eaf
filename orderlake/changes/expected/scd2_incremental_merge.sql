-- DuckDB: the type 2 history of customer states, from the whole log at once.
WITH effective AS (
    SELECT *, nullif(upper(trim(customer_state, ' ')), '') AS state
    FROM raw_customer_feed
    QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY change_seq DESC) = 1
),
turning_points AS (
    SELECT * FROM effective
    WINDOW in_time AS (PARTITION BY customer_id ORDER BY changed_at)
    QUALIFY op = 'D'
        OR coalesce(lag(op) OVER in_time, 'D') = 'D'
        OR lag(state) OVER in_time IS DISTINCT FROM state
)
SELECT customer_id, state, changed_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM (
    SELECT *, lead(changed_at) OVER (PARTITION BY customer_id ORDER BY changed_at) AS valid_to
    FROM turning_points
)
WHERE op <> 'D'
