-- DuckDB: each product with its category and its measurements as numbers.
WITH parsed AS (
    SELECT
        product_id,
        nullif(lower(trim(product_category_name, ' ')), '') AS category,
        list_transform(
            [
                product_name_length, product_description_length, product_photos_qty,
                product_weight_g, product_length_cm, product_height_cm, product_width_cm
            ],
            lambda written: nullif(trim(written, ' '), '')
        ) AS texts,
        list_transform(
            texts,
            lambda written: nullif(regexp_extract(written, '^([0-9]{1,9})(\.0+)?$', 1), '')::INT
        ) AS numbers
    FROM raw_products
)
SELECT
    product_id,
    category,
    product_category_name_english AS category_english,
    numbers[1] AS name_length,
    numbers[2] AS description_length,
    numbers[3] AS photos_qty,
    numbers[4] AS weight_g,
    numbers[5] AS length_cm,
    numbers[6] AS height_cm,
    numbers[7] AS width_cm,
    (list_count(texts) - list_count(numbers))::INT AS unreadable_count
FROM parsed
LEFT JOIN raw_category_translation ON product_category_name = category
