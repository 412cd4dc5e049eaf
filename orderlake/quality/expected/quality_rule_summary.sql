-- DuckDB: the checked and failed rows of each standing quality rule.
WITH scores (table_name, rule_name, checked_rows, failed_rows) AS (
    SELECT 'raw_orders', 'order_id_filled', count(*), count(*) FILTER (WHERE order_id IS NULL)
    FROM raw_orders
    UNION ALL
    SELECT 'raw_orders', 'order_id_unique', count(*), count(*) FILTER (WHERE copies > 1)
    FROM (SELECT count(order_id) OVER (PARTITION BY order_id) AS copies FROM raw_orders)
    UNION ALL
    SELECT 'raw_orders', 'customer_known', count(*), count(o.customer_id) - count(c.customer_id)
    FROM raw_orders o
    LEFT JOIN (SELECT DISTINCT customer_id FROM raw_customers) c ON o.customer_id = c.customer_id
    UNION ALL
    SELECT 'raw_orders', 'approved_in_order', count(*),
        count(*) FILTER (WHERE order_approved_at < order_purchase_timestamp)
    FROM raw_orders
    UNION ALL
    SELECT 'raw_customers', 'zip_format', count(*),
        count(*) FILTER (WHERE NOT regexp_full_match(customer_zip_code_prefix, '[0-9]{5}'))
    FROM raw_customers
    UNION ALL
    SELECT 'raw_order_items', 'price_filled', count(*), count(*) FILTER (WHERE price IS NULL)
    FROM raw_order_items
    UNION ALL
    SELECT 'raw_order_items', 'price_not_negative', count(*), count(*) FILTER (WHERE price < 0)
    FROM raw_order_items
    UNION ALL
    SELECT 'raw_order_payments', 'installments_positive', count(*),
        count(*) FILTER (WHERE payment_installments < 1)
    FROM raw_order_payments
    UNION ALL
    SELECT 'raw_order_reviews', 'score_in_range', count(*),
        count(*) FILTER (WHERE review_score NOT BETWEEN 1 AND 5)
    FROM raw_order_reviews
    UNION ALL
    SELECT 'raw_geolocation', 'latitude_in_range', count(*),
        count(*) FILTER (WHERE geolocation_lat NOT BETWEEN -90 AND 90)
    FROM raw_geolocation
)
SELECT *, failed_rows / nullif(checked_rows, 0) AS failed_share FROM scores
