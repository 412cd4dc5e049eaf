-- DuckDB: half the summed differences between the shares of each value in a batch and before it.
WITH cells (table_name, column_name, batch_no, cell) AS (
    SELECT 'raw_orders', 'order_status', batch_no, nullif(lower(trim(order_status, ' ')), '')
    FROM raw_orders
    UNION ALL
    SELECT 'raw_orders', 'customer_id', batch_no, if(customer_id IS NULL, NULL, 'filled')
    FROM raw_orders
    UNION ALL
    SELECT 'raw_customers', 'customer_state', batch_no, nullif(upper(trim(customer_state, ' ')), '')
    FROM raw_customers
    UNION ALL
    SELECT 'raw_order_payments', 'payment_type', batch_no,
        nullif(lower(trim(payment_type, ' ')), '')
    FROM raw_order_payments
    UNION ALL
    SELECT 'raw_order_reviews', 'review_score', batch_no, review_score::TEXT
    FROM raw_order_reviews
),
batches AS (SELECT DISTINCT table_name, column_name, batch_no FROM cells),
shares AS (
    SELECT
        table_name,
        column_name,
        b.batch_no,
        cell,
        count(*) FILTER (WHERE c.batch_no = b.batch_no) AS own,
        count(*) FILTER (WHERE c.batch_no < b.batch_no) AS earlier,
        own / sum(own) OVER batch AS own_share,
        earlier / nullif(sum(earlier) OVER batch, 0) AS earlier_share
    FROM batches b
    JOIN cells c USING (table_name, column_name)
    GROUP BY table_name, column_name, b.batch_no, cell
    WINDOW batch AS (PARTITION BY table_name, column_name, b.batch_no)
)
SELECT
    table_name,
    column_name,
    batch_no,
    sum(own)::BIGINT AS row_count,
    sum(if(cell IS NULL, own_share, 0)) AS null_share,
    count(cell) FILTER (WHERE own > 0 AND earlier = 0) AS new_values,
    sum(abs(own_share - earlier_share)) / 2 AS shift
FROM shares
GROUP BY ALL
