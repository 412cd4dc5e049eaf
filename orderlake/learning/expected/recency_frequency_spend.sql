-- DuckDB: the three figures per customer that segments are learned from.
WITH shop_orders AS (
    SELECT * FROM raw_orders WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY record_no DESC) = 1
),
items AS (
    SELECT * FROM raw_order_items WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY record_no DESC) = 1
),
purchases AS (
    SELECT *, timezone('UTC', order_purchase_timestamp)::DATE AS purchase_date
    FROM shop_orders
    WHERE customer_id IS NOT NULL AND purchase_date IS NOT NULL
)
SELECT
    customer_id,
    (max(max(purchase_date)) OVER () - max(purchase_date))::INT AS recency_days,
    count(DISTINCT order_id) AS order_count,
    coalesce(sum(price) FILTER (WHERE price > 0), 0)::DECIMAL(18, 2) AS spend
FROM purchases
LEFT JOIN items USING (order_id)
GROUP BY customer_id
