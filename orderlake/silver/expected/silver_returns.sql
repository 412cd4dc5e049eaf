-- DuckDB: each requested return, matched to what was ordered and delivered.
WITH shop_orders AS (
    SELECT * FROM raw_orders WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY record_no DESC) = 1
),
items AS (
    SELECT * FROM raw_order_items WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY record_no DESC) = 1
),
requested AS (
    SELECT
        order_id,
        product_id,
        count(DISTINCT event_id) AS request_count,
        min(event_time) AS requested_at
    FROM raw_web_events
    WHERE lower(trim(event_type, ' ')) = 'return_request'
        AND order_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY ALL
),
bought AS (
    SELECT order_id, product_id, count(*) AS units, sum(price) AS amount FROM items GROUP BY ALL
)
SELECT
    requested.*,
    coalesce(units, 0) AS units_bought,
    coalesce(amount, 0)::DECIMAL(18, 2) AS item_value,
    (
        timezone('UTC', requested_at)::DATE - timezone('UTC', order_delivered_customer_date)::DATE
    )::INT AS days_after_delivery,
    CASE
        WHEN record_no IS NULL THEN 'unknown_order'
        WHEN units IS NULL THEN 'not_in_order'
        WHEN order_delivered_customer_date IS NULL THEN 'not_delivered'
        ELSE 'matched'
    END AS outcome
FROM requested
LEFT JOIN bought USING (order_id, product_id)
LEFT JOIN shop_orders USING (order_id)
