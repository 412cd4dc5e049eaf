"""Incrementally update the orders data quality report from a stream.

The streaming state holds one counter per order id and customer id ever seen, since duplicates
count however late they arrive. A micro-batch updates only the counters for the keys it contains.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when

from orderlake.functions.measures import null_to_zero, total
from orderlake.operators.joins import lookup_join, union_by_name
from orderlake.quality.orders import KEY_QUALITY_COUNTS
from orderlake.sources.raw import read_raw
from orderlake.sources.schemas import BIGINT, CUSTOMERS, ORDERS, columns
from orderlake.storage.lakehouse import SILVER, Lakehouse
from orderlake.streaming.replay import DEFAULT_REPLAY_CHUNKS, replay_table
from orderlake.streaming.runner import (
    run_available_now,
    with_cached_batch,
    is_first_arrival,
    read_stream,
    with_arrival_time,
)

TABLE = "orders_quality_reports"
REPORT_SCHEMA = columns(piece_no=BIGINT, **dict.fromkeys(KEY_QUALITY_COUNTS, BIGINT))


def update_order_quality(
    lake: Lakehouse, input_dir: str, customers: DataFrame
) -> DataFrame:
    """Process all available order records, then store and return the cumulative report."""
    reports = lake.table(SILVER, TABLE, REPORT_SCHEMA)

    def append_report(key_counts: DataFrame, batch_id: int) -> None:
        report = _update_report(
            reports.read_batch(reports.last_batch()), key_counts, customers
        )
        reports.append(
            report.withColumn("piece_no", lit(batch_id)).to(REPORT_SCHEMA), batch_id
        )

    key_counts = _aggregate_key_counts(read_stream(lake.spark, input_dir, ORDERS))
    run_available_now(
        key_counts, lake.checkpoint_folder(TABLE), with_cached_batch(append_report)
    )
    # Counts never decrease, so the maximum is the latest value. Default to 0 if there is no data.
    return reports.publish().agg(
        *[null_to_zero(F.max(name)).alias(name) for name in KEY_QUALITY_COUNTS]
    )


def stream_orders_quality(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    num_chunks: int = DEFAULT_REPLAY_CHUNKS,
) -> DataFrame:
    """Replay the order records as a stream, storing the quality report after each chunk."""
    lake = lake or Lakehouse.scratch(spark)
    orders = read_raw(spark, data_dir, ORDERS)
    customers = read_raw(spark, data_dir, CUSTOMERS)
    for input_dir in replay_table(lake, TABLE, orders, "record_no", num_chunks):
        report = update_order_quality(lake, input_dir, customers)
    return report


def _aggregate_key_counts(orders: DataFrame) -> DataFrame:
    """Compute running row counts per order id, per customer id and overall, flagging new keys."""
    keys = orders.selectExpr(
        "stack(3, 'order', order_id, 'customer', customer_id, 'all', NULL) AS (kind, key)"
    )
    return (
        with_arrival_time(keys)
        .groupBy("kind", "key")
        .agg(count("*").alias("rows"), is_first_arrival().alias("is_new"))
    )


def _update_report(
    previous_report: DataFrame, key_counts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Update the previous report with the key counts that changed in a micro-batch."""
    customer_keys = customers.selectExpr(
        "'customer' AS kind", "customer_id AS key", "true AS is_known"
    )
    kind, is_new = col("kind"), col("is_new")
    null_key_count = when(isnull("key"), col("rows"))
    batch_metrics = lookup_join(
        key_counts, customer_keys.distinct(), ["kind", "key"]
    ).select(
        when(kind == "all", null_key_count).alias("row_count"),
        when(kind == "order", null_key_count).alias("null_order_id"),
        when(kind == "customer", null_key_count).alias("null_customer_id"),
        when((kind == "order") & is_new, 1).alias("order_ids"),
        when((kind == "customer") & is_new & isnull("is_known"), 1).alias(
            "orphan_customer_id"
        ),
    )
    previous_metrics = previous_report.withColumn(
        "order_ids", col("row_count") - col("duplicate_order_id")
    )
    row_count = null_to_zero(F.max("row_count"))
    return union_by_name([previous_metrics, batch_metrics]).agg(
        row_count.alias("row_count"),
        null_to_zero(F.max("null_order_id")).alias("null_order_id"),
        null_to_zero(F.max("null_customer_id")).alias("null_customer_id"),
        (row_count - total("order_ids")).alias("duplicate_order_id"),
        total("orphan_customer_id").alias("orphan_customer_id"),
    )
