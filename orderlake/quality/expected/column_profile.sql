-- DuckDB: the nulls, blanks, distinct values and longest text of every source column.
WITH cells (table_name, column_name, cell) AS (
    SELECT 'raw_orders', *
    FROM (SELECT COLUMNS(*)::TEXT FROM raw_orders)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_customers', *
    FROM (SELECT COLUMNS(*)::TEXT FROM raw_customers)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_order_items', *
    FROM (SELECT COLUMNS(*)::TEXT FROM raw_order_items)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_order_payments', *
    FROM (SELECT COLUMNS(*)::TEXT FROM raw_order_payments)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_order_reviews', *
    FROM (SELECT COLUMNS(*)::TEXT FROM raw_order_reviews)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_products', *
    FROM (SELECT COLUMNS(*)::TEXT FROM raw_products)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_sellers', *
    FROM (SELECT COLUMNS(*)::TEXT FROM raw_sellers)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_geolocation', *
    FROM (SELECT COLUMNS(*)::TEXT FROM raw_geolocation)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_category_translation', *
    FROM (SELECT COLUMNS(*)::TEXT FROM raw_category_translation)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
)
SELECT
    table_name,
    column_name,
    count(cells.column_name) AS row_count,
    row_count - count(cell) AS null_count,
    count(*) FILTER (WHERE trim(cell, ' ') = '') AS blank_count,
    count(DISTINCT if(data_type = 'DOUBLE' AND cell = '-0.0', '0.0', cell)) AS distinct_count,
    (max(length(cell)) FILTER (WHERE data_type = 'VARCHAR'))::INT AS max_length
FROM information_schema.columns
LEFT JOIN cells USING (table_name, column_name)
WHERE starts_with(table_name, 'raw_')
    AND table_name NOT IN ('raw_customer_feed', 'raw_web_events')
    AND column_name NOT IN ('record_no', 'batch_no')
GROUP BY table_name, column_name
