-- DuckDB: each day's orders against the mean of the 28 days before.
WITH shop_orders AS (
    SELECT * FROM raw_orders WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY record_no DESC) = 1
),
daily AS (
    SELECT timezone('UTC', order_purchase_timestamp)::DATE AS order_date, count(*) AS n
    FROM shop_orders
    WHERE order_date IS NOT NULL
    GROUP BY order_date
),
calendar AS (
    SELECT
        min(order_date) AS first_date,
        unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS today
    FROM daily
),
compared AS (
    SELECT
        today,
        coalesce(sum(n) FILTER (WHERE order_date = today), 0)::BIGINT AS order_count,
        if(today >= first_date + 28, coalesce(sum(n), 0) - order_count, NULL) AS recent
    FROM calendar
    LEFT JOIN daily ON order_date BETWEEN today - 28 AND today
    GROUP BY today, first_date
)
SELECT
    today AS order_date,
    order_count,
    recent / 28 AS baseline,
    CASE
        WHEN recent IS NULL THEN 'warmup'
        WHEN order_count * 28 > 2 * recent THEN 'high'
        WHEN order_count * 28 * 3 < recent THEN 'low'
        ELSE 'normal'
    END AS flag
FROM compared
