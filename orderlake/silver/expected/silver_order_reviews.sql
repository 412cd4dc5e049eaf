-- DuckDB: the last answered valid review of each order.
WITH reviews AS (
    SELECT * FROM raw_order_reviews WHERE review_id IS NOT NULL AND order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY review_id, order_id ORDER BY record_no DESC) = 1
)
SELECT
    order_id,
    review_id,
    review_score,
    nullif(trim(regexp_replace(review_comment_title, '[ \t\r\n]+', ' ', 'g'), ' '), '') AS title,
    nullif(trim(regexp_replace(review_comment_message, '[ \t\r\n]+', ' ', 'g'), ' '), '')
        AS message,
    review_answer_timestamp AS answered_at,
    count(*) OVER (PARTITION BY order_id) AS review_count
FROM reviews
WHERE review_score BETWEEN 1 AND 5 AND order_id IN (SELECT order_id FROM raw_orders)
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY review_answer_timestamp DESC NULLS LAST, record_no DESC
) = 1
