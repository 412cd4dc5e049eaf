-- DuckDB: delivery days and lateness per purchase month and customer state.
WITH shop_orders AS (
    SELECT * FROM raw_orders WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY record_no DESC) = 1
),
customers AS (
    SELECT * FROM raw_customers WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY record_no DESC) = 1
),
delivered AS (
    SELECT
        date_trunc('month', timezone('UTC', order_purchase_timestamp))::DATE AS purchase_month,
        coalesce(nullif(upper(trim(customer_state, ' ')), ''), 'UNKNOWN') AS state,
        timezone('UTC', order_delivered_customer_date)::DATE AS delivery_date,
        delivery_date - timezone('UTC', order_purchase_timestamp)::DATE AS took,
        delivery_date > timezone('UTC', order_estimated_delivery_date)::DATE AS is_late
    FROM shop_orders
    LEFT JOIN customers USING (customer_id)
    WHERE order_delivered_customer_date >= order_purchase_timestamp
)
SELECT
    purchase_month,
    state,
    count(*) AS delivered_orders,
    avg(took) AS avg_days,
    list(took ORDER BY took)[(count(*) + 1) // 2]::INT AS median_days,
    list(took ORDER BY took)[(9 * count(*) + 9) // 10]::INT AS p90_days,
    count(*) FILTER (WHERE is_late) AS late_orders,
    late_orders / nullif(count(is_late), 0) AS late_share
FROM delivered
GROUP BY purchase_month, state
