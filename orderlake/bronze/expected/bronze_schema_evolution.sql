-- DuckDB: every record of the landed orders files, bound by header name.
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
    WHERE regexp_full_match(file_path, 'orders-[^/]*\.csv') AND trim(line_text, ' ') <> ''
),
headers AS (
    SELECT
        file_path,
        list_transform(
            fields, lambda name: lower(trim(replace(coalesce(name, ''), chr(65279), ''), ' "'))
        ) AS header
    FROM order_lines
    WHERE place = 1
),
bound AS (
    SELECT
        *,
        list_transform(
            [
                'order_id', 'customer_id', 'order_status', 'order_purchase_timestamp',
                'order_approved_at', 'order_delivered_carrier_date',
                'order_delivered_customer_date', 'order_estimated_delivery_date'
            ],
            lambda name: coalesce(list_position(header, name), 0)
        ) AS places
    FROM order_lines
    JOIN headers USING (file_path)
    WHERE place > 1
)
SELECT
    file_path AS source_file,
    fields[places[1]] AS order_id,
    fields[places[2]] AS customer_id,
    fields[places[3]] AS order_status,
    timezone('UTC', try_strptime(fields[places[4]], '%Y-%m-%d %H:%M:%S'))
        AS order_purchase_timestamp,
    timezone('UTC', try_strptime(fields[places[5]], '%Y-%m-%d %H:%M:%S')) AS order_approved_at,
    timezone('UTC', try_strptime(fields[places[6]], '%Y-%m-%d %H:%M:%S'))
        AS order_delivered_carrier_date,
    timezone('UTC', try_strptime(fields[places[7]], '%Y-%m-%d %H:%M:%S'))
        AS order_delivered_customer_date,
    timezone('UTC', try_strptime(fields[places[8]], '%Y-%m-%d %H:%M:%S'))
        AS order_estimated_delivery_date,
    list_filter(
        list_transform(header, lambda name, n: if(n IN places, NULL, name || '=' || fields[n])),
        lambda extra: extra IS NOT NULL
    ) AS extra_fields
FROM bound
