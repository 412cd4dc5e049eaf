-- DuckDB: the orphans and unused parents of each foreign key.
WITH foreign_keys (child_table, key_column) AS (
    VALUES ('raw_orders', 'customer_id'), ('raw_order_items', 'order_id'),
        ('raw_order_items', 'product_id'), ('raw_order_items', 'seller_id'),
        ('raw_order_payments', 'order_id'), ('raw_order_reviews', 'order_id'),
        ('raw_web_events', 'product_id')
),
children (child_table, key_column, id) AS (
    SELECT 'raw_orders', 'customer_id', customer_id FROM raw_orders
    UNION ALL SELECT 'raw_order_items', 'order_id', order_id FROM raw_order_items
    UNION ALL SELECT 'raw_order_items', 'product_id', product_id FROM raw_order_items
    UNION ALL SELECT 'raw_order_items', 'seller_id', seller_id FROM raw_order_items
    UNION ALL SELECT 'raw_order_payments', 'order_id', order_id FROM raw_order_payments
    UNION ALL SELECT 'raw_order_reviews', 'order_id', order_id FROM raw_order_reviews
    UNION ALL SELECT 'raw_web_events', 'product_id', product_id FROM raw_web_events
),
parents (key_column, id) AS (
    SELECT 'customer_id', customer_id FROM raw_customers
    UNION SELECT 'order_id', order_id FROM raw_orders
    UNION SELECT 'product_id', product_id FROM raw_products
    UNION SELECT 'seller_id', seller_id FROM raw_sellers
),
counts AS (
    SELECT
        child_table,
        c.key_column,
        count(*) AS child_rows,
        count(*) - count(c.id) AS null_rows,
        count(c.id) - count(p.id) AS orphan_rows,
        count(DISTINCT [c.id]) FILTER (WHERE p.id IS NULL) AS orphan_keys,
        count(DISTINCT p.id) AS used_parents
    FROM children c
    LEFT JOIN parents p ON c.key_column = p.key_column AND c.id = p.id
    GROUP BY ALL
)
SELECT
    child_table,
    key_column,
    coalesce(child_rows, 0) AS child_rows,
    coalesce(null_rows, 0) AS null_rows,
    coalesce(orphan_rows, 0) AS orphan_rows,
    coalesce(orphan_keys, 0) AS orphan_keys,
    (SELECT count(id) FROM parents p WHERE p.key_column = f.key_column) - coalesce(used_parents, 0)
        AS unused_parent_keys
FROM foreign_keys f
LEFT JOIN counts USING (child_table, key_column)
