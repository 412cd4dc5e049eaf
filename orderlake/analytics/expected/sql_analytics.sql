-- DuckDB: review scores by how early or late the order was delivered.
WITH shop_orders AS (
    SELECT * FROM raw_orders WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY record_no DESC) = 1
),
reviews AS (
    SELECT * FROM raw_order_reviews WHERE review_id IS NOT NULL AND order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY review_id, order_id ORDER BY record_no DESC) = 1
),
judged AS (
    SELECT
        order_id,
        review_score,
        timezone('UTC', order_delivered_customer_date)::DATE
            - timezone('UTC', order_estimated_delivery_date)::DATE AS days_late
    FROM shop_orders
    JOIN reviews USING (order_id)
    WHERE review_score BETWEEN 1 AND 5
)
SELECT
    CASE
        WHEN days_late IS NULL THEN 'unknown'
        WHEN days_late <= 0 THEN 'on_time'
        WHEN days_late <= 3 THEN 'slightly_late'
        ELSE 'very_late'
    END AS punctuality,
    count(DISTINCT order_id) AS order_count,
    count(*) AS review_count,
    avg(review_score) AS avg_review_score,
    count(*) FILTER (WHERE review_score <= 2) / count(*) AS unhappy_share
FROM judged
GROUP BY punctuality
