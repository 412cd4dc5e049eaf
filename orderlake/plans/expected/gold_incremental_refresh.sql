-- DuckDB: the daily sales, each date compared with its figures before the newest batch.
WITH newest AS (
    SELECT max(batch_no) AS last_batch
    FROM (SELECT batch_no FROM raw_orders UNION SELECT batch_no FROM raw_order_items)
),
moments (moment, up_to) AS (
    SELECT 'before', last_batch - 1 FROM newest UNION ALL SELECT 'after', last_batch FROM newest
),
shop_orders AS (
    SELECT * FROM raw_orders JOIN moments ON batch_no <= up_to
    QUALIFY row_number() OVER (PARTITION BY moment, order_id ORDER BY record_no DESC) = 1
),
items AS (
    SELECT * FROM raw_order_items JOIN moments ON batch_no <= up_to WHERE order_item_id IS NOT NULL
    QUALIFY record_no = max(record_no) OVER (PARTITION BY moment, order_id, order_item_id)
),
marts AS (
    SELECT
        moment,
        timezone('UTC', order_purchase_timestamp)::DATE AS sales_date,
        count(DISTINCT order_id) AS order_count,
        count(*) AS item_count,
        coalesce(sum(price), 0)::DECIMAL(18, 2) AS gross_revenue
    FROM shop_orders
    JOIN items USING (moment, order_id)
    WHERE sales_date IS NOT NULL
    GROUP BY moment, sales_date
)
SELECT
    a.* EXCLUDE (moment),
    CASE
        WHEN b.sales_date IS NULL THEN 'new'
        WHEN (a.order_count, a.item_count, a.gross_revenue)
            = (b.order_count, b.item_count, b.gross_revenue) THEN 'same'
        ELSE 'changed'
    END AS refresh_state
FROM marts a
LEFT JOIN marts b ON a.sales_date = b.sales_date AND b.moment = 'before'
WHERE a.moment = 'after'
