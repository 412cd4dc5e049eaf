"""Keep a customer table in sync with the streaming CDC feed."""

from pyspark.sql import DataFrame, SparkSession

from orderlake.changes.cdc import CustomerReplica
from orderlake.sources.raw import read_raw
from orderlake.sources.schemas import CUSTOMER_FEED
from orderlake.storage.lakehouse import Lakehouse
from orderlake.streaming.replay import DEFAULT_REPLAY_CHUNKS, replay_table
from orderlake.streaming.runner import run_available_now, read_stream

TABLE = "streamed_customers"


def process_customer_feed(lake: Lakehouse, input_dir: str) -> DataFrame:
    """Apply all available changes, which may be out of order, and return non-deleted customers."""
    replica = CustomerReplica(lake, TABLE)
    changes = read_stream(lake.spark, input_dir, CUSTOMER_FEED)
    run_available_now(changes, lake.checkpoint_folder(TABLE), replica.apply)
    return replica.table.publish().filter("NOT is_deleted").drop("is_deleted")


def stream_cdc_apply(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    num_chunks: int = DEFAULT_REPLAY_CHUNKS,
) -> DataFrame:
    """Replay the CDC feed as a stream into a customer table, restarting after each chunk."""
    lake = lake or Lakehouse.scratch(spark)
    feed = read_raw(spark, data_dir, CUSTOMER_FEED)
    for input_dir in replay_table(lake, TABLE, feed, "batch_no", num_chunks):
        customers = process_customer_feed(lake, input_dir)
    return customers
