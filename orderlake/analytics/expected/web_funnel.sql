-- DuckDB: the visitors per day who reach each step of the purchase funnel in order.
WITH steps AS (
    SELECT
        visitor_id,
        event_time,
        timezone('UTC', event_time)::DATE AS event_date,
        lower(trim(event_type, ' ')) AS step
    FROM raw_web_events
    WHERE visitor_id IS NOT NULL AND event_time IS NOT NULL
),
visits AS (
    SELECT
        event_date,
        min(event_time) FILTER (WHERE step = 'product_view') AS viewed_at,
        list(event_time) FILTER (WHERE step = 'add_to_cart') AS carts,
        list(event_time) FILTER (WHERE step = 'checkout') AS checkouts,
        list(event_time) FILTER (WHERE step = 'purchase') AS purchases
    FROM steps
    GROUP BY visitor_id, event_date
),
progress AS (
    SELECT
        event_date,
        list_min(list_filter(carts, lambda t: t >= viewed_at)) AS carted_at,
        list_min(list_filter(checkouts, lambda t: t >= carted_at)) AS checked_out_at,
        list_min(list_filter(purchases, lambda t: t >= checked_out_at)) AS purchased_at
    FROM visits
    WHERE viewed_at IS NOT NULL
)
SELECT
    event_date,
    count(*) AS viewed,
    count(carted_at) AS carted,
    count(checked_out_at) AS checked_out,
    count(purchased_at) AS purchased,
    purchased / viewed AS conversion
FROM progress
GROUP BY event_date
