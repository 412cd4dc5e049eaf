"""Reconciliation of row counts across layers, and of billed against paid amounts."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, when

from orderlake.bronze.ingest import bronze_table
from orderlake.functions.measures import MONEY, sum_money, null_to_zero
from orderlake.operators.joins import lookup_join, union_by_name
from orderlake.operators.rules import ValidationResult
from orderlake.plans.sales_load import ARRIVAL_ORDER_SQL, is_batch_range_label
from orderlake.silver.current import CurrentRecords
from orderlake.silver.orders import check_orders
from orderlake.sources.raw import read_raw
from orderlake.sources.records import RECORD_POSITION
from orderlake.sources.schemas import CUSTOMERS, ORDERS, Source
from orderlake.storage.lakehouse import GOLD, SILVER, Lakehouse

TOLERANCE = Decimal("0.01")


def reconcile_layers(
    bronze: DataFrame,
    silver: ValidationResult,
    source: Source,
    order_by_sql: str = "record_no",
) -> DataFrame:
    """Check that each batch's bronze row count equals its valid, rejected and superseded total.

    All four counts are computed independently, so a row dropped or duplicated in silver leaves its
    batch unbalanced. `order_by_sql` is a SQL expression that orders a key's records by arrival.
    """
    duplicate_keys = (
        bronze.groupBy(*source.keys)
        .agg(F.max(expr(order_by_sql)).alias("newest"), count("*").alias("records"))
        .filter("records > 1")
    )
    rows_by_category = {
        "bronze_rows": bronze,
        "valid_rows": silver.valid,
        "rejected_rows": silver.rejected,
        "duplicate_rows": lookup_join(
            bronze, duplicate_keys, source.keys, "inner"
        ).filter(f"{order_by_sql} < newest"),
    }
    labelled_rows = union_by_name(
        df.select("batch_no", lit(category).alias("fate"))
        for category, df in rows_by_category.items()
    )
    return (
        labelled_rows.groupBy("batch_no")
        .agg(
            *[
                count_if(col("fate") == category).alias(category)
                for category in rows_by_category
            ]
        )
        .withColumn(
            "balanced",
            expr("bronze_rows = valid_rows + rejected_rows + duplicate_rows"),
        )
    )


def reconcile_payments(
    orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    tolerance: Decimal = TOLERANCE,
) -> DataFrame:
    """Return the billed amount, paid amount and `outcome` for each order id in any input table."""
    billed = null_to_zero("price") + null_to_zero("freight_value")
    entries = union_by_name(
        [
            orders.select("order_id", lit(True).alias("ordered")),
            items.select("order_id", billed.alias("billed")),
            payments.select("order_id", null_to_zero("payment_value").alias("paid")),
        ]
    )
    has_order = count("ordered") > 0
    difference = sum_money("paid") - sum_money("billed")
    outcome = (
        when(~has_order, "no_order")
        .when(count("billed") == 0, "no_items")
        .when(count("paid") == 0, "no_payment")
        .when(F.abs(difference) <= lit(Decimal(str(tolerance))), "matched")
        .when(difference > 0, "overpaid")
        .otherwise("underpaid")
    )
    return entries.groupBy("order_id").agg(
        has_order.alias("has_order"),
        sum_money("billed").alias("billed_value"),
        sum_money("paid").alias("paid_value"),
        difference.cast(MONEY).alias("difference"),
        outcome.alias("outcome"),
    )


def audit_reconcile(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Reconcile order records as valid, quarantined or superseded, and write the audit table.

    Existing silver orders are audited as is; missing ones are built first. If the load pipelines
    maintain them, they are audited against the bronze table, including its source file metadata.
    """
    lake = lake or Lakehouse.scratch(spark)
    bronze = read_raw(spark, data_dir, ORDERS)
    order_by_sql = "record_no"
    if is_batch_range_label(lake.stored_table(SILVER, "orders").last_batch()):
        bronze = bronze_table(lake, ORDERS).read()
        order_by_sql = f"struct({ARRIVAL_ORDER_SQL}, {RECORD_POSITION})"
    silver = lake.read_validated("orders") or lake.write_validated(
        "orders", check_orders(bronze, read_raw(spark, data_dir, CUSTOMERS))
    )
    return lake.write(
        GOLD, "orders_audit", reconcile_layers(bronze, silver, ORDERS, order_by_sql)
    )


def payment_reconciliation(
    spark: SparkSession, data_dir: str, tolerance: Decimal = TOLERANCE
) -> DataFrame:
    """Reconcile each order's payments with its prices and freight, and classify any mismatch.

    Differences up to `tolerance` are treated as rounding errors.
    """
    current = CurrentRecords(spark, data_dir)
    return reconcile_payments(
        current.orders, current.items, current.payments, tolerance
    )
