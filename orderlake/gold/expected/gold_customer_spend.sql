-- DuckDB: the lifetime orders and spend of each person.
WITH shop_orders AS (
    SELECT * FROM raw_orders WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY record_no DESC) = 1
),
items AS (
    SELECT * FROM raw_order_items WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY record_no DESC) = 1
),
customers AS (
    SELECT * FROM raw_customers WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY record_no DESC) = 1
)
SELECT
    customer_unique_id,
    count(DISTINCT customer_id) AS account_count,
    count(DISTINCT order_id) AS order_count,
    count(order_item_id) AS item_count,
    sum(coalesce(price, 0) + coalesce(freight_value, 0))::DECIMAL(18, 2) AS total_spend,
    total_spend::DOUBLE / order_count AS avg_order_value,
    min(order_purchase_timestamp) AS first_purchase_at,
    max(order_purchase_timestamp) AS last_purchase_at
FROM shop_orders
JOIN customers USING (customer_id)
LEFT JOIN items USING (order_id)
WHERE customer_unique_id IS NOT NULL
GROUP BY customer_unique_id
