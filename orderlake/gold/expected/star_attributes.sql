-- DuckDB: each sold item with the attributes that its dimension keys must lead to.
WITH shop_orders AS (
    SELECT * FROM raw_orders QUALIFY record_no = max(record_no) OVER (PARTITION BY order_id)
),
items AS (
    SELECT * FROM raw_order_items WHERE order_item_id IS NOT NULL
    QUALIFY record_no = max(record_no) OVER (PARTITION BY order_id, order_item_id)
),
addresses AS (
    SELECT order_id, feed.customer_id, customer_state, op
    FROM shop_orders JOIN raw_customer_feed AS feed
        ON feed.customer_id = shop_orders.customer_id AND changed_at <= order_purchase_timestamp
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_seq DESC) = 1
)
SELECT items.order_id, order_item_id, price::DECIMAL(18, 2) AS price,
    strftime(timezone('UTC', order_purchase_timestamp), '%Y%m%d')::INT AS date_key,
    raw_products.product_id, raw_sellers.seller_id, addresses.customer_id, customer_state
FROM items
JOIN shop_orders USING (order_id)
LEFT JOIN raw_products ON raw_products.product_id = items.product_id
LEFT JOIN raw_sellers ON raw_sellers.seller_id = items.seller_id
LEFT JOIN addresses ON addresses.order_id = items.order_id AND op <> 'D'
WHERE order_purchase_timestamp IS NOT NULL
