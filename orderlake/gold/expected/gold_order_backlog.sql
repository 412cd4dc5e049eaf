-- DuckDB: the orders opened, closed, open and overdue on each day.
WITH shop_orders AS (
    SELECT * FROM raw_orders WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY record_no DESC) = 1
),
spans AS (
    SELECT
        timezone('UTC', order_purchase_timestamp)::DATE AS opens,
        timezone('UTC', order_delivered_customer_date)::DATE AS delivered,
        if(delivered < opens, opens, delivered) AS closes,
        timezone('UTC', order_estimated_delivery_date)::DATE AS promised
    FROM shop_orders
    WHERE opens IS NOT NULL
        AND coalesce(lower(trim(order_status, ' ')), '') NOT IN ('canceled', 'unavailable')
),
calendar AS (
    SELECT unnest(generate_series(min(opens), max(opens), INTERVAL 1 DAY))::DATE AS today FROM spans
)
SELECT
    today AS backlog_date,
    count(*) FILTER (WHERE opens = today) AS opened,
    count(*) FILTER (WHERE closes = today) AS closed,
    count(*) FILTER (WHERE closes IS NULL OR closes > today) AS open_orders,
    count(*) FILTER (WHERE (closes IS NULL OR closes > today) AND promised < today)
        AS overdue_orders
FROM calendar
JOIN spans ON opens <= today
GROUP BY today
