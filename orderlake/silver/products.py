"""Silver products."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, size, trim

from orderlake.functions.conditions import true_condition_names
from orderlake.functions.text import lower_code, whole_number
from orderlake.operators.joins import require_unique
from orderlake.sources.raw import read_raw
from orderlake.sources.schemas import PRODUCTS, TRANSLATIONS
from orderlake.storage.lakehouse import SILVER, Lakehouse

# Each column is parsed from the corresponding `product_<name>` string column.
NUMERIC_COLUMNS = (
    "name_length",
    "description_length",
    "photos_qty",
    "weight_g",
    "length_cm",
    "height_cm",
    "width_cm",
)


def standardize_translations(translations: DataFrame) -> DataFrame:
    """Map each `category` to its English name. Duplicate categories fail the job."""
    return require_unique(
        translations, TRANSLATIONS.keys, "The category translation"
    ).select(
        col("product_category_name").alias("category"),
        col("product_category_name_english").alias("category_english"),
    )


def standardize_products(products: DataFrame, translations: DataFrame) -> DataFrame:
    """Normalize product categories, join their English names and parse the numeric columns.

    Non-blank values that are not whole numbers become null and are counted in `unreadable_count`.
    """
    numeric_exprs = {name: whole_number(f"product_{name}") for name in NUMERIC_COLUMNS}
    parsed = products.withColumns(
        {"category": lower_code("product_category_name"), **numeric_exprs}
    )
    parse_failures = {
        name: isnull(name) & (trim(f"product_{name}") != "") for name in NUMERIC_COLUMNS
    }
    return parsed.join(
        standardize_translations(translations), "category", "left"
    ).select(
        "product_id",
        "category",
        "category_english",
        *NUMERIC_COLUMNS,
        size(true_condition_names(parse_failures)).alias("unreadable_count"),
    )


def silver_products(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Write the silver products table with numeric measurements and translated categories."""
    products = standardize_products(
        read_raw(spark, data_dir, PRODUCTS), read_raw(spark, data_dir, TRANSLATIONS)
    )
    return (lake or Lakehouse.scratch(spark)).write(SILVER, "products", products)


def silver_category_translation(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Write the silver lookup table of English category names."""
    translations = standardize_translations(read_raw(spark, data_dir, TRANSLATIONS))
    return (lake or Lakehouse.scratch(spark)).write(
        SILVER, TRANSLATIONS.bronze_table, translations
    )
