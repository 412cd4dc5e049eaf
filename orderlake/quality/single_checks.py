"""Individual metrics from the orders quality report, for monitors that track only one.

Each reads only the column it needs, and the row and null counts avoid a wide shuffle.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from orderlake.operators.keys import (
    profile_foreign_key,
    profile_primary_key,
    count_nulls,
)
from orderlake.sources.raw import read_raw
from orderlake.sources.schemas import CUSTOMERS, ORDERS


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw order records."""
    return read_raw(spark, data_dir, ORDERS).agg(count("*").alias("row_count"))


def null_order_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the order records with a null order id."""
    return count_nulls(read_raw(spark, data_dir, ORDERS), ["order_id"])


def null_customer_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the order records with a null customer id."""
    return count_nulls(read_raw(spark, data_dir, ORDERS), ["customer_id"])


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct order ids, including null."""
    return read_raw(spark, data_dir, ORDERS).select(*ORDERS.keys).distinct()


def distinct_key_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distinct count of order ids, treating null as one id."""
    counts = profile_primary_key(read_raw(spark, data_dir, ORDERS), ORDERS.keys)
    return counts.select(col("distinct_keys").alias("distinct_key_count"))


def duplicate_order_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate order records, excluding the first record of each id."""
    counts = profile_primary_key(read_raw(spark, data_dir, ORDERS), ORDERS.keys)
    return counts.select(col("duplicate_rows").alias("duplicate_order_id"))


def orphan_customer_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct customer ids in the orders with no matching customer, including null."""
    orders = read_raw(spark, data_dir, ORDERS)
    customers = read_raw(spark, data_dir, CUSTOMERS)
    counts = profile_foreign_key(orders, customers, "customer_id")
    return counts.select(col("orphan_keys").alias("orphan_customer_id"))
