-- DuckDB: each item with its order, customer, seller and category.
WITH shop_orders AS (
    SELECT * FROM raw_orders WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY record_no DESC) = 1
),
items AS (
    SELECT * FROM raw_order_items WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY record_no DESC) = 1
),
customers AS (
    SELECT * FROM raw_customers WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY record_no DESC) = 1
),
products AS (
    SELECT product_id, nullif(lower(trim(product_category_name, ' ')), '') AS category
    FROM raw_products
),
enriched AS (
    SELECT
        order_id,
        order_item_id,
        product_id,
        seller_id,
        price::DECIMAL(18, 2) AS price,
        freight_value::DECIMAL(18, 2) AS freight_value,
        customer_id,
        order_purchase_timestamp,
        customer_unique_id,
        nullif(upper(trim(customer_state, ' ')), '') AS customer_state,
        nullif(upper(trim(seller_state, ' ')), '') AS seller_state,
        category,
        product_category_name_english AS category_english
    FROM items
    LEFT JOIN shop_orders USING (order_id)
    LEFT JOIN customers USING (customer_id)
    LEFT JOIN raw_sellers USING (seller_id)
    LEFT JOIN products USING (product_id)
    LEFT JOIN raw_category_translation ON product_category_name = category
)
SELECT *, customer_state = seller_state AS same_state FROM enriched
