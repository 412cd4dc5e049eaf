-- DuckDB: the product pairs in at least two orders, by pairing up every order.
WITH items AS (
    SELECT * FROM raw_order_items WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY record_no DESC) = 1
),
baskets AS (SELECT DISTINCT order_id, product_id FROM items WHERE product_id IS NOT NULL),
entries AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS product_orders FROM baskets)
SELECT
    a.product_id AS product_a,
    b.product_id AS product_b,
    count(*) AS pair_orders,
    a.product_orders AS orders_a,
    b.product_orders AS orders_b,
    pair_orders * (SELECT count(DISTINCT order_id) FROM baskets) / (orders_a * orders_b) AS lift
FROM entries a
JOIN entries b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY product_a, product_b, orders_a, orders_b
HAVING count(*) >= 2
