-- What lateness costs in review scores. Up to grace_days past the promised date is slightly late.
WITH order_reviews AS (
    SELECT
        order_id,
        count(*) AS reviews,
        sum(review_score) AS points,
        count_if(review_score <= 2) AS unhappy
    FROM IDENTIFIER(:silver || '.latest_order_reviews')
    WHERE review_score BETWEEN 1 AND 5
    GROUP BY order_id
),

lateness AS (
    SELECT
        order_id,
        floor(unix_seconds(order_delivered_customer_date) / 86400)
            - floor(unix_seconds(order_estimated_delivery_date) / 86400) AS days_late
    FROM IDENTIFIER(:silver || '.latest_orders')
)

SELECT
    CASE
        WHEN days_late IS NULL THEN 'unknown'
        WHEN days_late <= 0 THEN 'on_time'
        WHEN days_late <= :grace_days THEN 'slightly_late'
        ELSE 'very_late'
    END AS punctuality,
    count(*) AS order_count,
    sum(reviews) AS review_count,
    sum(points) / sum(reviews) AS avg_review_score,
    sum(unhappy) / sum(reviews) AS unhappy_share
FROM lateness
JOIN order_reviews USING (order_id)
GROUP BY ALL
