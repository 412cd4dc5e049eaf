-- DuckDB: the order lines with an unreadable time or not exactly eight fields.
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
    QUALIFY place > 1
)
SELECT
    file_path AS source_file,
    line_text AS raw_record,
    len(fields)::INT AS field_count,
    list_filter(
        [
            'order_purchase_timestamp',
            'order_approved_at',
            'order_delivered_carrier_date',
            'order_delivered_customer_date',
            'order_estimated_delivery_date'
        ],
        lambda name, n:
            fields[n + 3] IS NOT NULL AND try_strptime(fields[n + 3], '%Y-%m-%d %H:%M:%S') IS NULL
    ) AS bad_columns
FROM order_lines
WHERE field_count <> 8 OR len(bad_columns) > 0
