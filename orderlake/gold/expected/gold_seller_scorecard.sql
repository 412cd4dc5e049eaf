-- DuckDB: every seller's sales, late hand-overs and mean review score.
WITH shop_orders AS (
    SELECT * FROM raw_orders WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY record_no DESC) = 1
),
items AS (
    SELECT * FROM raw_order_items WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY record_no DESC) = 1
),
reviews AS (
    SELECT * FROM raw_order_reviews WHERE review_id IS NOT NULL AND order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY review_id, order_id ORDER BY record_no DESC) = 1
),
sold AS (SELECT * FROM items JOIN shop_orders USING (order_id)),
scores AS (
    SELECT seller_id, avg(review_score) AS score
    FROM (SELECT DISTINCT seller_id, order_id FROM sold)
    JOIN reviews USING (order_id)
    WHERE review_score BETWEEN 1 AND 5
    GROUP BY seller_id
)
SELECT
    seller_id,
    count(order_id) AS item_count,
    count(DISTINCT order_id) AS order_count,
    coalesce(sum(price), 0)::DECIMAL(18, 2) AS gross_revenue,
    count(shipping_limit_date) FILTER (WHERE order_delivered_carrier_date IS NOT NULL)
        AS shipped_items,
    count(*) FILTER (WHERE order_delivered_carrier_date > shipping_limit_date) AS late_items,
    late_items / nullif(shipped_items, 0) AS late_share,
    any_value(score) AS avg_review_score
FROM raw_sellers
LEFT JOIN sold USING (seller_id)
LEFT JOIN scores USING (seller_id)
GROUP BY seller_id
