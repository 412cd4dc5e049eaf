-- DuckDB: the rows of each batched silver table that fail each rule.
WITH checked (table_name, batch_no, tags) AS (
    SELECT 'orders', batch_no, [
        if(order_id IS NULL, 'null_order_id', NULL),
        if(customer_id IS NULL, 'null_customer_id', NULL),
        if(customer_id IS NULL OR customer_id IN (SELECT customer_id FROM raw_customers),
            NULL, 'orphan_customer_id'),
        if(order_purchase_timestamp IS NULL, 'null_purchase_time', NULL)
    ]
    FROM raw_orders
    QUALIFY order_id IS NULL OR record_no = max(record_no) OVER (PARTITION BY order_id)
    UNION ALL
    SELECT 'customers', batch_no, ['null_customer_id'] FROM raw_customers WHERE customer_id IS NULL
    UNION ALL
    SELECT 'order_items', batch_no, [
        if(order_id IS NULL, 'null_order_id', NULL),
        if(order_item_id IS NULL, 'null_order_item_id', NULL),
        if(order_id IS NULL OR order_id IN (SELECT order_id FROM raw_orders),
            NULL, 'unknown_order'),
        if(product_id IN (SELECT product_id FROM raw_products), NULL, 'unknown_product'),
        if(seller_id IN (SELECT seller_id FROM raw_sellers), NULL, 'unknown_seller'),
        if(price >= 0, NULL, 'bad_price'),
        if(freight_value < 0, 'bad_freight', NULL)
    ]
    FROM raw_order_items
    QUALIFY order_id IS NULL OR order_item_id IS NULL
        OR record_no = max(record_no) OVER (PARTITION BY order_id, order_item_id)
    UNION ALL
    SELECT 'order_payments', batch_no, [
        if(order_id IS NULL, 'null_order_id', NULL),
        if(payment_sequential IS NULL, 'null_payment_sequential', NULL),
        if(order_id IS NULL OR order_id IN (SELECT order_id FROM raw_orders),
            NULL, 'unknown_order'),
        if(payment_value >= 0, NULL, 'bad_value')
    ]
    FROM raw_order_payments
    QUALIFY order_id IS NULL OR payment_sequential IS NULL
        OR record_no = max(record_no) OVER (PARTITION BY order_id, payment_sequential)
    UNION ALL
    SELECT 'order_reviews', batch_no, [
        if(review_id IS NULL, 'null_review_id', NULL),
        if(order_id IS NULL, 'null_order_id', NULL),
        if(order_id IS NULL OR order_id IN (SELECT order_id FROM raw_orders),
            NULL, 'unknown_order'),
        if(review_score BETWEEN 1 AND 5, NULL, 'bad_score')
    ]
    FROM raw_order_reviews
    QUALIFY review_id IS NULL OR order_id IS NULL
        OR record_no = max(record_no) OVER (PARTITION BY review_id, order_id)
)
SELECT
    table_name,
    rule_name,
    count(*) AS failed_rows,
    count(*) FILTER (WHERE list_count(tags) = 1) AS sole_reason_rows,
    min(batch_no) AS first_batch,
    max(batch_no) AS last_batch
FROM (SELECT *, unnest(tags) AS rule_name FROM checked)
WHERE rule_name IS NOT NULL
GROUP BY ALL
