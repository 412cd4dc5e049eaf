-- DuckDB: each item's latest record, with the rules that it fails.
WITH items AS (
    SELECT * FROM raw_order_items WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY record_no DESC) = 1
)
SELECT
    i.order_id,
    order_item_id,
    i.product_id,
    i.seller_id,
    shipping_limit_date,
    price::DECIMAL(18, 2) AS price,
    freight_value::DECIMAL(18, 2) AS freight_value,
    list_filter(
        [
            if(o.order_id IS NULL, 'unknown_order', NULL),
            if(p.product_id IS NULL, 'unknown_product', NULL),
            if(s.seller_id IS NULL, 'unknown_seller', NULL),
            if(price IS NULL OR price < 0, 'bad_price', NULL),
            if(freight_value < 0, 'bad_freight', NULL)
        ],
        lambda tag: tag IS NOT NULL
    ) AS failed_rules,
    len(failed_rules) = 0 AS is_valid
FROM items i
LEFT JOIN (SELECT DISTINCT order_id FROM raw_orders) o ON i.order_id = o.order_id
LEFT JOIN raw_products p ON i.product_id = p.product_id
LEFT JOIN raw_sellers s ON i.seller_id = s.seller_id
