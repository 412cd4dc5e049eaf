"""Quarantined silver rows by failed rule, showing which source fixes would recover the most rows."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, explode, lit, size

from orderlake.concurrency import run_concurrently
from orderlake.operators.joins import union_by_name
from orderlake.operators.rules import FAILED_RULES
from orderlake.silver.customers import silver_customers
from orderlake.silver.items import silver_order_items
from orderlake.silver.orders import silver_orders
from orderlake.silver.payments import silver_order_payments
from orderlake.silver.reviews import silver_order_reviews
from orderlake.storage.lakehouse import Lakehouse

# Batch-loaded silver tables, mapped to the jobs that build them.
BATCHED_TABLES = {
    "orders": silver_orders,
    "customers": silver_customers,
    "order_items": silver_order_items,
    "order_payments": silver_order_payments,
    "order_reviews": silver_order_reviews,
}


def summarize_rejects(rejected_by_table: Mapping[str, DataFrame]) -> DataFrame:
    """Summarize failed rows, rows failing no other rule, and the batch range per table and rule."""
    failures = union_by_name(
        rejected.select(
            lit(name).alias("table_name"),
            explode(FAILED_RULES).alias("rule_name"),
            (size(FAILED_RULES) == 1).alias("is_sole"),
            "batch_no",
        )
        for name, rejected in rejected_by_table.items()
    )
    return failures.groupBy("table_name", "rule_name").agg(
        count("*").alias("failed_rows"),
        count_if("is_sole").alias("sole_reason_rows"),
        F.min("batch_no").alias("first_batch"),
        F.max("batch_no").alias("last_batch"),
    )


def quarantine_summary(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Count the quarantined rows per table and rule, building any missing silver table first."""
    lake = lake or Lakehouse.scratch(spark)
    pending_jobs = [
        job for name, job in BATCHED_TABLES.items() if not lake.read_validated(name)
    ]
    run_concurrently(
        spark, [partial(job, spark, data_dir, lake) for job in pending_jobs]
    )
    return summarize_rejects(
        {name: lake.read_validated(name).rejected for name in BATCHED_TABLES}
    )
