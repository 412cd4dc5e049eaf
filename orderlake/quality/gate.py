"""Batch-level data quality gate that accepts or quarantines entire batches of orders."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from orderlake.concurrency import run_concurrently
from orderlake.quality.orders import KEY_QUALITY_COUNTS, compute_key_quality
from orderlake.sources.raw import read_raw
from orderlake.sources.schemas import BIGINT, CUSTOMERS, FLAG, INT, ORDERS, columns
from orderlake.storage.files import read_folders
from orderlake.storage.lakehouse import BRONZE, Lakehouse

MAX_NULL_KEY_SHARE = 0.05

REPORT_SCHEMA = columns(
    batch_no=INT, **dict.fromkeys(KEY_QUALITY_COUNTS, BIGINT), passed=FLAG
)


def evaluate_batches(
    orders: DataFrame, customers: DataFrame, max_null_share: float = MAX_NULL_KEY_SHARE
) -> DataFrame:
    """Compute key quality and a `passed` flag per batch, using the customers as of that batch."""
    counts = compute_key_quality(
        orders, customers, by=["batch_no"], known_as_of="batch_no"
    )
    # Use decimal arithmetic so that a batch exactly at the threshold passes.
    max_null_keys = col("row_count") * lit(Decimal(str(max_null_share)))
    null_keys = col("null_order_id") + col("null_customer_id")
    return counts.withColumn("passed", null_keys <= max_null_keys)


def gate_new_batches(
    lake: Lakehouse,
    orders: DataFrame,
    customers: DataFrame,
    max_null_share: float = MAX_NULL_KEY_SHARE,
) -> DataFrame:
    """Evaluate the batches that have no report yet, and return all stored reports.

    Each batch is written in full to `orders_accepted` or `orders_held`. Its report is committed
    last, so the batch is re-evaluated if the run is interrupted.
    """
    reports = lake.table(BRONZE, "orders_gate_reports", REPORT_SCHEMA)
    accepted = lake.table(BRONZE, "orders_accepted", orders.schema)
    held = lake.table(BRONZE, "orders_held", orders.schema)
    pending = orders.filter(reports.lacks("batch_no"))
    results = evaluate_batches(pending, customers, max_null_share)
    order_parts, report_parts = run_concurrently(
        lake.spark,
        [lambda: lake.write_batches(pending), lambda: lake.write_batches(results)],
    )
    new_reports = read_folders(lake.spark, report_parts.values(), REPORT_SCHEMA)
    for batch_no, passed in sorted(new_reports.select("batch_no", "passed").collect()):
        (accepted if passed else held).adopt(
            order_parts[batch_no], orders.schema, batch_no
        )
        reports.adopt(report_parts[batch_no], REPORT_SCHEMA, batch_no)
    lake.publish(accepted, held, reports)
    return reports.read()


def batch_quality_gate(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    max_null_share: float = MAX_NULL_KEY_SHARE,
) -> DataFrame:
    """Accept or quarantine each new orders batch by its null key rate, and store the results.

    It is safer to quarantine a corrupt export entirely than to clean it row by row.
    """
    orders = read_raw(spark, data_dir, ORDERS)
    customers = read_raw(spark, data_dir, CUSTOMERS)
    return gate_new_batches(
        lake or Lakehouse.scratch(spark), orders, customers, max_null_share
    )
