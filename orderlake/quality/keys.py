"""Primary key, foreign key and key skew reports for the raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from orderlake.operators.joins import union_by_name
from orderlake.operators.keys import profile_foreign_key, profile_primary_key
from orderlake.operators.sketches import find_frequent_values
from orderlake.sources.raw import read_raw
from orderlake.sources.schemas import (
    CSV_SOURCES,
    CUSTOMERS,
    GEOLOCATION,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
    WEB_EVENTS,
)

# (child table, key column, parent table); the column has the same name in both tables.
FOREIGN_KEYS = (
    (ORDERS, "customer_id", CUSTOMERS),
    (ITEMS, "order_id", ORDERS),
    (ITEMS, "product_id", PRODUCTS),
    (ITEMS, "seller_id", SELLERS),
    (PAYMENTS, "order_id", ORDERS),
    (REVIEWS, "order_id", ORDERS),
    (WEB_EVENTS, "product_id", PRODUCTS),
)

# Grouping and join keys that a single value can dominate.
SKEW_PRONE_COLUMNS = (
    (ORDERS, "customer_id"),
    (ITEMS, "product_id"),
    (ITEMS, "seller_id"),
    (GEOLOCATION, "geolocation_zip_code_prefix"),
    (WEB_EVENTS, "visitor_id"),
)


def source_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completeness and uniqueness of each source's business key.

    This shows how many rows deduplication and quarantine will remove.
    """
    return union_by_name(
        profile_primary_key(read_raw(spark, data_dir, source), source.keys).select(
            lit(source.raw_table).alias("table_name"), "*"
        )
        for source in CSV_SOURCES
        if source.keys
    )


def referential_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every foreign key relationship between the raw tables in both directions.

    An inner join would drop the orphans; unreferenced parents may indicate a missing delivery.
    """
    return union_by_name(
        profile_foreign_key(
            read_raw(spark, data_dir, child), read_raw(spark, data_dir, parent), key
        ).select(
            lit(child.raw_table).alias("child_table"), lit(key).alias("key_column"), "*"
        )
        for child, key, parent in FOREIGN_KEYS
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find key values that account for at least `min_share` of a column, without a full shuffle.

    Hot keys come from crawlers, resellers and placeholders; they distort averages and slow joins.
    """
    return union_by_name(
        find_frequent_values(
            read_raw(spark, data_dir, source), column, min_share
        ).select(lit(source.raw_table).alias("table_name"), "*")
        for source, column in SKEW_PRONE_COLUMNS
    )
