-- DuckDB: every record of the landed orders files, bound by position.
WITH order_lines AS (
    SELECT
        file_path,
        line_text,
        row_number() OVER (PARTITION BY file_path ORDER BY line_no) AS place,
        list_transform(
            regexp_extract_all(line_text || ',', '("[^"]*"|[^,]*),', 1),
            lambda field: nullif(trim(field, '"'), '')
        ) AS fields
    FROM landing_lines
    WHERE regexp_full_match(file_path, 'orders-[^/]*\.csv')
        AND regexp_matches(line_text, '[^\x00-\x20]')
    QUALIFY place > 1
)
SELECT
    fields[1] AS order_id,
    fields[2] AS customer_id,
    fields[3] AS order_status,
    timezone('UTC', try_strptime(fields[4], '%Y-%m-%d %H:%M:%S')) AS order_purchase_timestamp,
    timezone('UTC', try_strptime(fields[5], '%Y-%m-%d %H:%M:%S')) AS order_approved_at,
    timezone('UTC', try_strptime(fields[6], '%Y-%m-%d %H:%M:%S')) AS order_delivered_carrier_date,
    timezone('UTC', try_strptime(fields[7], '%Y-%m-%d %H:%M:%S')) AS order_delivered_customer_date,
    timezone('UTC', try_strptime(fields[8], '%Y-%m-%d %H:%M:%S')) AS order_estimated_delivery_date
FROM order_lines
