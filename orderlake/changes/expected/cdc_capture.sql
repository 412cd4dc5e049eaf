-- DuckDB: the differences between the exported customers and the end of the change log.
WITH customers AS (
    SELECT * FROM raw_customers WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY record_no DESC) = 1
),
last_changes AS (
    SELECT * FROM raw_customer_feed
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY change_seq DESC) = 1
),
paired AS (
    SELECT
        customer_id,
        CASE WHEN a.record_no IS NULL THEN 'I' WHEN b.change_seq IS NULL THEN 'D' ELSE 'U' END
            AS op,
        [a.customer_zip_code_prefix, a.customer_city, a.customer_state] AS earlier,
        [b.customer_zip_code_prefix, b.customer_city, b.customer_state] AS later
    FROM customers a
    FULL JOIN (SELECT * FROM last_changes WHERE op <> 'D') b USING (customer_id)
)
SELECT
    customer_id,
    op,
    if(op = 'D', earlier[1], later[1]) AS customer_zip_code_prefix,
    if(op = 'D', earlier[2], later[2]) AS customer_city,
    if(op = 'D', earlier[3], later[3]) AS customer_state,
    list_filter(
        ['customer_zip_code_prefix', 'customer_city', 'customer_state'],
        lambda name, n: op = 'U' AND earlier[n] IS DISTINCT FROM later[n]
    ) AS changed_columns
FROM paired
WHERE op <> 'U' OR len(changed_columns) > 0
