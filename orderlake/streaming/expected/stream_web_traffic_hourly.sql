-- DuckDB: the events received within a day, per hour and type.
WITH web_events AS (SELECT DISTINCT * FROM raw_web_events)
SELECT
    timezone('UTC', date_trunc('hour', timezone('UTC', event_time))) AS hour_start,
    coalesce(nullif(lower(trim(event_type, ' ')), ''), 'unknown') AS event_type,
    count(*) AS event_count,
    count(customer_id) AS signed_in_events,
    max(received_at) AS last_received_at
FROM web_events
WHERE received_at BETWEEN event_time AND event_time + INTERVAL 24 HOUR
GROUP BY 1, 2
