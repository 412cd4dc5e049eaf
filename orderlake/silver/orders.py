"""Silver orders and order lifecycle metrics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, least, lit

from orderlake.functions.dates import days_between, elapsed_seconds
from orderlake.functions.text import lower_code
from orderlake.operators.deduplicate import deduplicate, latest
from orderlake.operators.rules import (
    ForeignKey,
    NotNull,
    Rule,
    apply_rules,
    build_key_rules,
)
from orderlake.sources.raw import read_raw
from orderlake.sources.schemas import CUSTOMERS, ORDERS
from orderlake.storage.lakehouse import Lakehouse

PURCHASED_AT = "order_purchase_timestamp"
APPROVED_AT = "order_approved_at"
SHIPPED_AT = "order_delivered_carrier_date"
DELIVERED_AT = "order_delivered_customer_date"
ESTIMATED_DELIVERY_AT = "order_estimated_delivery_date"


def standardize_orders(orders: DataFrame) -> DataFrame:
    """Normalize the order status. Ids are left unchanged and must match exactly."""
    return orders.withColumn("order_status", lower_code("order_status"))


def order_rules(customers: DataFrame) -> list[Rule]:
    """Return the silver order rules: non-null ids and purchase time, and an existing customer."""
    return [
        *build_key_rules(["order_id", "customer_id"]),
        ForeignKey("orphan_customer_id", "customer_id", customers),
        NotNull("null_purchase_time", PURCHASED_AT),
    ]


def check_orders(records: DataFrame, customers: DataFrame) -> DataFrame:
    """Validate each order's latest record. Even if invalid, it supersedes older valid records."""
    return apply_rules(
        standardize_orders(deduplicate(records, ORDERS.keys)), order_rules(customers)
    )


def days_late() -> Column:
    """Return the days from the estimated to the actual delivery date, ignoring the time of day."""
    return days_between(ESTIMATED_DELIVERY_AT, DELIVERED_AT)


def was_delivered() -> Column:
    """Return true for orders whose delivery timestamp is non-null and not before the purchase."""
    return col(DELIVERED_AT) >= col(PURCHASED_AT)


def compute_lifecycle_metrics(orders: DataFrame) -> DataFrame:
    """Compute each order's stage durations and lateness, and flag out-of-order timestamps."""
    durations = {
        "approval_seconds": elapsed_seconds(PURCHASED_AT, APPROVED_AT),
        "dispatch_seconds": elapsed_seconds(APPROVED_AT, SHIPPED_AT),
        "transit_seconds": elapsed_seconds(SHIPPED_AT, DELIVERED_AT),
        "delivery_seconds": elapsed_seconds(PURCHASED_AT, DELIVERED_AT),
    }
    metrics = orders.withColumns(durations).select(
        "order_id", *durations, days_late().alias("days_late")
    )
    return metrics.withColumns(
        {"is_late": col("days_late") > 0, "out_of_order": least(*durations, lit(0)) < 0}
    )


def silver_orders(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Write each order's latest record to silver or quarantine; return valid and rejected rows.

    The silver table has no null, duplicate or orphan keys, so it is safe to join.
    """
    lake = lake or Lakehouse.scratch(spark)
    validated = check_orders(
        read_raw(spark, data_dir, ORDERS), read_raw(spark, data_dir, CUSTOMERS)
    )
    return lake.write_validated("orders", validated).together().drop("batch_no")


def order_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order's stage durations from purchase to delivery, and flag late deliveries.

    Negative durations are kept and flagged because they indicate incorrect timestamps.
    """
    return compute_lifecycle_metrics(
        latest(read_raw(spark, data_dir, ORDERS), ORDERS.keys)
    )
