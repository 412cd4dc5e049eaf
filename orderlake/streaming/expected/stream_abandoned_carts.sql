-- DuckDB: the timely cart additions that no purchase follows within an hour.
WITH timely AS (
    SELECT DISTINCT *, lower(trim(event_type, ' ')) AS kind
    FROM raw_web_events
    WHERE visitor_id IS NOT NULL
        AND received_at BETWEEN event_time AND event_time + INTERVAL 24 HOUR
)
SELECT event_id, visitor_id, customer_id, product_id, event_time
FROM timely cart
WHERE kind = 'add_to_cart' AND NOT EXISTS (
    SELECT 1 FROM timely
    WHERE kind = 'purchase'
        AND visitor_id = cart.visitor_id
        AND event_time BETWEEN cart.event_time AND cart.event_time + INTERVAL 60 MINUTE
)
