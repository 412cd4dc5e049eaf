-- DuckDB: events, visitors, customers and products per day and event type.
SELECT
    timezone('UTC', coalesce(event_time, received_at))::DATE AS event_date,
    coalesce(nullif(lower(trim(event_type, ' ')), ''), 'unknown') AS event_type,
    count(DISTINCT event_id) AS event_count,
    count(DISTINCT visitor_id) AS visitor_count,
    count(DISTINCT customer_id) AS customer_count,
    count(DISTINCT product_id) AS product_count
FROM raw_web_events
GROUP BY 1, 2
