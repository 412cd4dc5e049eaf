-- Sales by purchase month and customer state. 'all' marks a subtotal.
WITH order_totals AS (
    SELECT order_id, count(*) AS items, sum(price) AS revenue
    FROM IDENTIFIER(:silver || '.latest_order_items')
    GROUP BY order_id
),

-- One row per customer and month, so that a reseller's orders do not pile up in the next join.
customer_months AS (
    SELECT
        customer_id,
        date_format(
            date_from_unix_date(int(floor(unix_seconds(order_purchase_timestamp) / 86400))),
            'yyyy-MM'
        ) AS sales_month,
        count(*) AS orders,
        sum(items) AS items,
        sum(revenue) AS revenue
    FROM IDENTIFIER(:silver || '.latest_orders')
    JOIN order_totals USING (order_id)
    WHERE order_purchase_timestamp IS NOT NULL
    GROUP BY ALL
),

-- The window shares the join's shuffle.
located AS (
    SELECT
        sales.*,
        coalesce(customers.state, 'UNKNOWN') AS state,
        min(sales_month) OVER (PARTITION BY sales.customer_id) AS first_month
    FROM customer_months AS sales
    LEFT JOIN IDENTIFIER(:silver || '.latest_customers') AS customers
        ON sales.customer_id = customers.customer_id
),

-- A customer has one state, so counting only their first month counts them once across months.
-- count(DISTINCT) would shuffle every customer id again for each level of the cube.
cells AS (
    SELECT
        sales_month,
        state,
        sum(orders) AS orders,
        CASE grouping(sales_month)
            WHEN 0 THEN count(customer_id)
            ELSE count(customer_id) FILTER (WHERE sales_month = first_month)
        END AS customers,
        sum(items) AS items,
        sum(revenue) AS revenue
    FROM located
    GROUP BY CUBE (sales_month, state)
    UNION ALL
    -- A cube of nothing has no rows, but the grand total is always reported.
    SELECT NULL, NULL, 0, 0, 0, 0
)

SELECT
    coalesce(sales_month, 'all') AS sales_month,
    coalesce(state, 'all') AS state,
    sum(orders) AS order_count,
    sum(customers) AS customer_count,
    sum(items) AS item_count,
    CAST(coalesce(sum(revenue), 0) AS DECIMAL(18, 2)) AS gross_revenue
FROM cells
GROUP BY ALL
