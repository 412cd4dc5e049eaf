"""Incremental loads of new batches and files through all three layers, matching a full load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, struct, when

from orderlake.bronze.ingest import Patterns, ingest_folder
from orderlake.gold.sales import MEASURES, open_sales_daily, refresh_sales_daily
from orderlake.plans.sales_load import SALES_SOURCES, SalesLoad, is_batch_range_label
from orderlake.sources.raw import read_raw
from orderlake.sources.schemas import ITEMS, ORDERS
from orderlake.storage.lakehouse import Lakehouse
from orderlake.streaming.replay import replay_files


def load_new_files(
    lake: Lakehouse, landing_dir: str, patterns: Patterns = None
) -> DataFrame:
    """Ingest new customer, order and item files, then incrementally update silver and gold.

    Returns the daily sales table. Nothing is written if there are no new files.
    """
    ingest_folder(lake, landing_dir, SALES_SOURCES, patterns)
    return SalesLoad(lake).advance()


def medallion_incremental_run(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Update all three layers to the latest batch and return the daily sales.

    This is the routine load: it rewrites only the orders affected by new batches. Each source
    batch must be complete when it is first read.
    """
    load = SalesLoad(lake or Lakehouse.scratch(spark))
    load.take_history(data_dir)
    return load.advance()


def medallion_history_then_files(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None, waves: int = 2
) -> DataFrame:
    """Backfill history in one pass, then load CSV files into the same tables in `waves` increments.

    This is the onboarding flow for a new shop: a backfill followed by incremental loads. File
    records take precedence over historical records. Returns the daily sales.
    """
    lake = lake or Lakehouse.scratch(spark)
    load = SalesLoad(lake)
    load.take_history(data_dir)
    if not load.ledger.commits:
        load.rebuild()
    for landing_dir in replay_files(lake, data_dir, SALES_SOURCES, waves):
        load_new_files(lake, landing_dir)
    return spark.table(load.sales.name)


def gold_incremental_refresh(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Refresh the daily sales mart and label each date with the effect of the latest batch.

    A mart managed by `SalesLoad` is updated through silver, so it still excludes rejected rows.
    Otherwise it includes every order and, if needed, is first built from all but the latest batch.
    """
    lake = lake or Lakehouse.scratch(spark)
    mart = open_sales_daily(lake)
    if is_batch_range_label(mart.last_batch()):
        medallion_incremental_run(spark, data_dir, lake)
        mart = open_sales_daily(lake)
    else:
        refresh_sales_daily(
            mart, *(read_raw(spark, data_dir, source) for source in (ORDERS, ITEMS))
        )

    measures = struct(*MEASURES)
    previous_df = mart.read(before=mart.last_batch()).select(
        "sales_date", measures.alias("before")
    )
    refresh_state = (
        when(isnull("before"), "new")
        .when(measures == col("before"), "same")
        .otherwise("changed")
    )
    joined_df = mart.publish().join(previous_df, "sales_date", "left")
    return joined_df.withColumn("refresh_state", refresh_state).drop("before")
