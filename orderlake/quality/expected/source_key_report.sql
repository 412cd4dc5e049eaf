-- DuckDB: the row, null-key, distinct-key and duplicate counts of each keyed source.
WITH keys (table_name, parts) AS (
    SELECT 'raw_orders', [order_id] FROM raw_orders
    UNION ALL SELECT 'raw_customers', [customer_id] FROM raw_customers
    UNION ALL SELECT 'raw_order_items', [order_id, order_item_id::TEXT] FROM raw_order_items
    UNION ALL SELECT 'raw_order_payments', [order_id, payment_sequential::TEXT]
        FROM raw_order_payments
    UNION ALL SELECT 'raw_order_reviews', [review_id, order_id] FROM raw_order_reviews
    UNION ALL SELECT 'raw_products', [product_id] FROM raw_products
    UNION ALL SELECT 'raw_sellers', [seller_id] FROM raw_sellers
    UNION ALL SELECT 'raw_category_translation', [product_category_name]
        FROM raw_category_translation
),
sources (table_name) AS (
    VALUES ('raw_orders'), ('raw_customers'), ('raw_order_items'), ('raw_order_payments'),
        ('raw_order_reviews'), ('raw_products'), ('raw_sellers'), ('raw_category_translation')
)
SELECT
    table_name,
    coalesce(sum(n), 0)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (WHERE list_count(parts) < len(parts)), 0)::BIGINT AS null_key_rows,
    count(parts) AS distinct_keys,
    row_count - distinct_keys AS duplicate_rows,
    coalesce(max(n), 0) AS max_rows_per_key
FROM sources
LEFT JOIN (SELECT table_name, parts, count(*) AS n FROM keys GROUP BY ALL) USING (table_name)
GROUP BY table_name
