-- DuckDB: the exact visitors of each day and of the 7 and 30 days up to it.
WITH visits AS (
    SELECT DISTINCT timezone('UTC', event_time)::DATE AS visit_date, visitor_id
    FROM raw_web_events
    WHERE visitor_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT
    event_date,
    count(DISTINCT visitor_id) FILTER (WHERE visit_date = event_date) AS visitors_1d,
    count(DISTINCT visitor_id) FILTER (WHERE visit_date > event_date - 7) AS visitors_7d,
    count(DISTINCT visitor_id) AS visitors_30d
FROM (SELECT DISTINCT visit_date AS event_date FROM visits)
JOIN visits ON visit_date BETWEEN event_date - 29 AND event_date
GROUP BY event_date
