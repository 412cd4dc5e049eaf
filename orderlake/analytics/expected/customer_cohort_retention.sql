-- DuckDB: the people of each first-purchase month who buy in later months.
WITH shop_orders AS (
    SELECT * FROM raw_orders WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY record_no DESC) = 1
),
customers AS (
    SELECT * FROM raw_customers WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY record_no DESC) = 1
),
purchases AS (
    SELECT
        customer_unique_id AS person,
        date_trunc('month', timezone('UTC', order_purchase_timestamp))::DATE AS order_month,
        min(order_month) OVER (PARTITION BY person) AS cohort_month
    FROM shop_orders
    JOIN customers USING (customer_id)
    WHERE person IS NOT NULL AND order_month IS NOT NULL
),
cohorts AS (SELECT cohort_month, count(DISTINCT person) AS cohort_size FROM purchases GROUP BY ALL)
SELECT
    cohort_month,
    date_diff('month', cohort_month, order_month)::INT AS months_since,
    count(*) AS order_count,
    count(DISTINCT person) AS active_people,
    cohort_size,
    active_people / cohort_size AS retention
FROM purchases
JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
