-- DuckDB: each order with its item, payment and review totals.
WITH shop_orders AS (
    SELECT * FROM raw_orders WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY record_no DESC) = 1
),
items AS (
    SELECT * FROM raw_order_items WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY record_no DESC) = 1
),
payments AS (
    SELECT * FROM raw_order_payments WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL
    QUALIFY record_no = max(record_no) OVER (PARTITION BY order_id, payment_sequential)
),
reviews AS (
    SELECT * FROM raw_order_reviews WHERE review_id IS NOT NULL AND order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY review_id, order_id ORDER BY record_no DESC) = 1
),
item_totals AS (
    SELECT
        order_id,
        count(*) AS units,
        count(DISTINCT seller_id) AS sellers,
        sum(price) AS prices,
        sum(freight_value) AS freight
    FROM items
    GROUP BY order_id
),
payment_totals AS (
    SELECT order_id, count(*) AS parts, sum(payment_value) AS paid FROM payments GROUP BY order_id
),
scores AS (
    SELECT order_id, avg(review_score) AS avg_review_score
    FROM reviews
    WHERE review_score BETWEEN 1 AND 5
    GROUP BY order_id
)
SELECT
    order_id,
    customer_id,
    nullif(lower(trim(order_status, ' ')), '') AS order_status,
    timezone('UTC', order_purchase_timestamp)::DATE AS purchase_date,
    coalesce(units, 0) AS item_count,
    coalesce(sellers, 0) AS seller_count,
    coalesce(prices, 0)::DECIMAL(18, 2) AS item_value,
    coalesce(freight, 0)::DECIMAL(18, 2) AS freight_value,
    coalesce(parts, 0) AS payment_count,
    coalesce(paid, 0)::DECIMAL(18, 2) AS paid_value,
    avg_review_score
FROM shop_orders
LEFT JOIN item_totals USING (order_id)
LEFT JOIN payment_totals USING (order_id)
LEFT JOIN scores USING (order_id)
