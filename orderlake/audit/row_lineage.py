"""Row-level lineage from the daily sales mart to its source batches, files and records."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    count,
    inline,
    isnotnull,
    lit,
    struct,
)

from orderlake.functions.dates import distinct_month_keys, utc_date
from orderlake.functions.measures import MONEY, sum_money
from orderlake.operators.joins import lookup_join
from orderlake.plans.full_load import medallion_full_load
from orderlake.silver.current import CurrentRecords
from orderlake.silver.orders import PURCHASED_AT
from orderlake.sources.landing import SOURCE_FILE
from orderlake.sources.schemas import ITEMS, ORDERS
from orderlake.storage.lakehouse import SILVER, Lakehouse

_SALES_TABLES = ("order_items", "orders", "customers")


def trace_sales(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Summarize the mart's source records and revenue by sales date, source table and batch.

    Inputs must have one row per key, with the original `record_no` and `batch_no`. The output rows
    for a date sum to its order count, item count and gross revenue in the mart.
    """
    item_batches = items.groupBy("order_id", "batch_no").agg(
        struct(
            lit(ITEMS.raw_table).alias("source_table"),
            col("batch_no"),
            count("*").alias("row_count"),
            F.min("record_no").alias("first_record_no"),
            F.max("record_no").alias("last_record_no"),
            sum_money("price").alias("revenue"),
        ).alias("origin")
    )
    # Each order's collected list has one entry per batch, regardless of its item count.
    item_lineage = item_batches.groupBy("order_id").agg(
        collect_list("origin").alias("origins")
    )
    order_lineage = struct(
        lit(ORDERS.raw_table).alias("source_table"),
        col("batch_no"),
        lit(1).cast("bigint").alias("row_count"),
        col("record_no").alias("first_record_no"),
        col("record_no").alias("last_record_no"),
        lit(None).cast(MONEY).alias("revenue"),
    )
    return (
        orders.filter(isnotnull(PURCHASED_AT))
        .join(item_lineage, "order_id")
        .select(
            utc_date(PURCHASED_AT).alias("sales_date"),
            inline(concat("origins", array(order_lineage))),
        )
        .groupBy("sales_date", "source_table", "batch_no")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.min("first_record_no").alias("first_record_no"),
            F.max("last_record_no").alias("last_record_no"),
            F.sum("revenue").cast(MONEY).alias("revenue"),
        )
    )


def lineage_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the source batches and record number ranges for each day of the sales mart.

    Use this to locate the relevant bronze records when a day's metrics look wrong.
    """
    current = CurrentRecords(spark, data_dir)
    return trace_sales(current.orders, current.items)


def trace_to_files(lake: Lakehouse, sales_date: date | None = None) -> DataFrame:
    """Return the items in the stored daily sales and their source files, for one date or all.

    Reads the silver tables maintained by the load pipelines, pruned to the month of `sales_date`
    if one is given.
    """
    items, orders, customers = (
        lake.stored_table(SILVER, name) for name in _SALES_TABLES
    )
    source_file = col(SOURCE_FILE)
    items_df, orders_df = items.read(), orders.read()
    if sales_date:
        # Some of the month's items may have been superseded, so look them up again by key.
        date_filter = col("sales_date") == sales_date
        order_ids = (
            items.read(months=distinct_month_keys([sales_date]))
            .filter(date_filter)
            .select("order_id")
        )
        items_df = items.find(order_ids).filter(date_filter)
        orders_df = orders.find(order_ids)
    item_lineage = items_df.select(
        "sales_date", *ITEMS.keys, "price", source_file.alias("item_file")
    ).join(
        orders_df.select("order_id", "customer_id", source_file.alias("order_file")),
        "order_id",
    )
    customer_files = customers.read().select(
        "customer_id", source_file.alias("customer_file")
    )
    file_columns = ["item_file", "order_file", "customer_file"]
    return lookup_join(item_lineage, customer_files, ["customer_id"]).select(
        "sales_date", *ITEMS.keys, "price", *file_columns
    )


def lineage_source_files(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """List each item in the daily sales mart with its item, order and customer source files.

    Use this to find the files to inspect when investigating a metric. A full load runs first only
    if the silver tables were not produced by the same load.
    """
    lake = lake or Lakehouse.scratch(spark)
    tables = [lake.stored_table(SILVER, name) for name in _SALES_TABLES]
    if not all(table.last_batch() == tables[0].last_batch() != "" for table in tables):
        medallion_full_load(spark, data_dir, lake)
    return trace_to_files(lake)
