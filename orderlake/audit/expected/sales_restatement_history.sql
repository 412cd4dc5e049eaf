-- DuckDB: monthly sales, recomputed from scratch as of every batch.
WITH batches AS (
    SELECT batch_no AS as_of_batch, lead(batch_no) OVER (ORDER BY batch_no) AS next_batch
    FROM (SELECT batch_no FROM raw_orders UNION SELECT batch_no FROM raw_order_items)
),
shop_orders AS (
    SELECT * FROM raw_orders JOIN batches ON batch_no <= as_of_batch
    QUALIFY record_no = max(record_no) OVER (PARTITION BY as_of_batch, order_id)
),
items AS (
    SELECT * FROM raw_order_items JOIN batches ON batch_no <= as_of_batch
    WHERE order_item_id IS NOT NULL
    QUALIFY record_no = max(record_no) OVER (PARTITION BY as_of_batch, order_id, order_item_id)
),
standing AS (
    SELECT
        as_of_batch,
        date_trunc('month', timezone('UTC', order_purchase_timestamp))::DATE AS sales_month,
        count(*) AS units,
        sum(price) AS revenue
    FROM shop_orders
    JOIN items USING (as_of_batch, order_id)
    WHERE sales_month IS NOT NULL
    GROUP BY ALL
),
earlier AS (
    SELECT next_batch AS as_of_batch, sales_month, revenue AS earlier_revenue
    FROM standing
    JOIN batches USING (as_of_batch)
    WHERE next_batch IS NOT NULL
)
SELECT
    as_of_batch,
    sales_month,
    coalesce(units, 0) AS item_count,
    coalesce(revenue, 0)::DECIMAL(18, 2) AS gross_revenue,
    (gross_revenue - coalesce(earlier_revenue, 0))::DECIMAL(18, 2) AS revenue_change
FROM standing
FULL JOIN earlier USING (as_of_batch, sales_month)
