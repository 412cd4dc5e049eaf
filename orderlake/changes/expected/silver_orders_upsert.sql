-- DuckDB: what merging each batch does to the table of current orders.
WITH candidates AS (
    SELECT
        *,
        row(
            customer_id, order_status, order_purchase_timestamp, order_approved_at,
            order_delivered_carrier_date, order_delivered_customer_date,
            order_estimated_delivery_date
        ) AS content
    FROM raw_orders
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, batch_no ORDER BY record_no DESC) = 1
),
outcomes AS (
    SELECT
        c.record_no,
        CASE
            WHEN s.record_no IS NULL THEN 'inserted'
            WHEN c.record_no > s.record_no AND c.content IS DISTINCT FROM s.content THEN 'updated'
            ELSE 'unchanged'
        END AS outcome
    FROM candidates c
    LEFT JOIN candidates s ON c.order_id = s.order_id AND s.batch_no < c.batch_no
    QUALIFY row_number() OVER (PARTITION BY c.record_no ORDER BY s.record_no DESC) = 1
),
merges AS (
    SELECT
        batch_no,
        count(*) AS input_rows,
        count(*) FILTER (WHERE order_id IS NULL) AS null_key_rows,
        count(*) FILTER (WHERE outcome = 'inserted') AS inserted,
        count(*) FILTER (WHERE outcome = 'updated') AS updated,
        count(*) FILTER (WHERE outcome = 'unchanged') AS unchanged
    FROM raw_orders
    LEFT JOIN outcomes USING (record_no)
    GROUP BY batch_no
)
SELECT *, (sum(inserted) OVER (ORDER BY batch_no))::BIGINT AS table_rows FROM merges
