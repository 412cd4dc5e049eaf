-- DuckDB: each visitor's sessions, cut at pauses of over 30 minutes.
WITH web_events AS (SELECT DISTINCT * FROM raw_web_events),
paced AS (
    SELECT *, epoch_us(event_time) - lag(epoch_us(event_time)) OVER in_time AS pause
    FROM web_events
    WHERE visitor_id IS NOT NULL AND event_time IS NOT NULL
    WINDOW in_time AS (PARTITION BY visitor_id ORDER BY event_time, event_id)
),
numbered AS (
    SELECT *, count(*) FILTER (WHERE pause > 1800000000) OVER so_far AS session_no
    FROM paced
    WINDOW so_far AS (PARTITION BY visitor_id ORDER BY event_time, event_id)
)
SELECT
    visitor_id,
    min(event_time) AS session_start,
    max(event_time) AS session_end,
    count(*) AS event_count,
    count(DISTINCT product_id) AS product_count,
    last(customer_id ORDER BY event_time, event_id) FILTER (WHERE customer_id IS NOT NULL)
        AS customer_id,
    count(*) FILTER (WHERE lower(trim(event_type, ' ')) = 'purchase') > 0 AS has_purchase
FROM numbered
GROUP BY visitor_id, session_no
