-- DuckDB: each web event once, with its payload as typed columns.
WITH web_events AS (SELECT DISTINCT * FROM raw_web_events),
parsed AS (
    SELECT *, if(json_valid(payload) AND regexp_matches(payload, '^\s*\{'), payload, NULL) AS doc
    FROM web_events
)
SELECT
    event_id,
    event_time,
    timezone('UTC', coalesce(event_time, received_at))::DATE AS event_date,
    visitor_id,
    customer_id,
    nullif(lower(trim(event_type, ' ')), '') AS event_type,
    product_id,
    order_id,
    doc IS NOT NULL AS payload_ok,
    if(json_type(doc, '$.device') = 'VARCHAR', doc ->> '$.device', NULL) AS device,
    if(json_type(doc, '$.query') = 'VARCHAR', doc ->> '$.query', NULL) AS search_query,
    if(json_type(doc, '$.reason') = 'VARCHAR', doc ->> '$.reason', NULL) AS return_reason,
    if(json_type(doc, '$.quantity') LIKE '%BIGINT', try_cast(doc ->> '$.quantity' AS INT), NULL)
        AS quantity
FROM parsed
