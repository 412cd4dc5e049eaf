"""Match the orders stream with the payments stream.

A stream-stream join cannot retract a match, and must either drop late rows or keep unbounded
state. Instead, the latest records from both streams are upserted into a table, and each
micro-batch recomputes the matches for its affected orders from that table.
"""

from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, count, isnull, when

from orderlake.functions.conditions import all_not_null
from orderlake.functions.measures import sum_money
from orderlake.operators.deduplicate import get_latest_per_group
from orderlake.operators.joins import union_by_name
from orderlake.silver.orders import PURCHASED_AT
from orderlake.sources.raw import read_raw
from orderlake.sources.schemas import ORDERS, PAYMENTS
from orderlake.storage.lakehouse import SILVER, Lakehouse
from orderlake.streaming.replay import DEFAULT_REPLAY_CHUNKS, replay_table
from orderlake.streaming.runner import run_available_now, read_stream

TABLE = "order_payment_matches"


def match_payments(records: DataFrame) -> DataFrame:
    """Aggregate orders and payments by order id. Order records have a null `payment_sequential`."""
    is_order = isnull("payment_sequential")
    match_state = (
        when(bool_and(is_order), "awaiting_payment")
        .when(bool_or(is_order), "paid")
        .otherwise("awaiting_order")
    )
    return records.groupBy("order_id").agg(
        F.max("customer_id").alias("customer_id"),
        F.max(PURCHASED_AT).alias(PURCHASED_AT),
        count("payment_sequential").alias("payment_count"),
        sum_money("payment_value").alias("paid_value"),
        match_state.alias("match_state"),
    )


def process_orders_and_payments(
    lake: Lakehouse, orders_dir: str, payments_dir: str
) -> DataFrame:
    """Process all available orders and payments and return the match table."""
    orders = read_stream(lake.spark, orders_dir, ORDERS).filter(
        all_not_null(ORDERS.keys)
    )
    payments = read_stream(lake.spark, payments_dir, PAYMENTS).filter(
        all_not_null(PAYMENTS.keys)
    )
    combined = union_by_name(
        [
            orders.select("order_id", "record_no", "customer_id", PURCHASED_AT),
            payments.select(
                "order_id", "record_no", "payment_sequential", "payment_value"
            ),
        ]
    )
    records = lake.keyed_table(
        SILVER,
        "order_payment_records",
        PAYMENTS.keys,
        version="record_no",
        schema=combined.schema,
    )
    matches = lake.keyed_table(
        SILVER, TABLE, ORDERS.keys, schema=match_payments(records.read()).schema
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        records.merge(
            get_latest_per_group(batch_df, records.keys, "record_no"), batch_id
        )
        affected_order_ids = records.read_batch(batch_id).select("order_id")
        matches.merge(match_payments(records.find(affected_order_ids)), batch_id)

    run_available_now(combined, lake.checkpoint_folder(TABLE), upsert_batch)
    return matches.publish()


def stream_order_payment_match(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    num_chunks: int = DEFAULT_REPLAY_CHUNKS,
) -> DataFrame:
    """Replay orders and payments as two streams and track the match state of each order id."""
    lake = lake or Lakehouse.scratch(spark)
    sources = {f"matched_{source.name}": source for source in (ORDERS, PAYMENTS)}
    replays = [
        replay_table(
            lake, name, read_raw(spark, data_dir, source), "record_no", num_chunks
        )
        for name, source in sources.items()
    ]
    for _ in zip_longest(*replays):
        matches = process_orders_and_payments(lake, *map(lake.inbox_folder, sources))
    return matches
