-- DuckDB: the English name of each category.
SELECT product_category_name AS category, product_category_name_english AS category_english
FROM raw_category_translation
