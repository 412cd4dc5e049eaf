-- DuckDB: the customer dimension without its surrogate keys.
WITH mentions AS (
    SELECT * FROM raw_customers UNION ALL BY NAME SELECT customer_id, batch_no FROM raw_orders
)
SELECT
    customer_id,
    arg_max_null(customer_unique_id, record_no) AS customer_unique_id,
    arg_max_null(customer_state, record_no) AS customer_state,
    min(batch_no) AS first_batch,
    count(record_no) = 0 AS is_placeholder,
    min(batch_no) FILTER (record_no IS NOT NULL) IS DISTINCT FROM first_batch AS was_placeholder
FROM mentions
WHERE customer_id IS NOT NULL
GROUP BY customer_id
