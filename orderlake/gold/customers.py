"""The customer dimension and lifetime spend per unique customer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, lit, struct

from orderlake.functions.measures import sum_money, null_to_zero, safe_divide, total
from orderlake.operators.joins import union_by_name
from orderlake.operators.keys import surrogate_key
from orderlake.silver.current import CurrentRecords
from orderlake.silver.orders import PURCHASED_AT
from orderlake.sources.raw import read_raw
from orderlake.sources.schemas import (
    BIGINT,
    CUSTOMERS,
    FLAG,
    INT,
    ORDERS,
    TEXT,
    columns,
)
from orderlake.storage.lakehouse import GOLD, Lakehouse
from orderlake.storage.tables import KeyedTable

DIMENSION_SCHEMA = columns(
    customer_id=TEXT,
    customer_key=BIGINT,
    customer_unique_id=TEXT,
    customer_state=TEXT,
    first_batch=INT,
    is_placeholder=FLAG,
    was_placeholder=FLAG,
    record_no=BIGINT,
)


def customer_spend(
    orders: DataFrame, items: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate orders and spend, including freight, across each person's current accounts."""
    order_totals = items.groupBy("order_id").agg(
        count("*").alias("item_count"),
        F.sum(null_to_zero("price") + null_to_zero("freight_value")).alias("spend"),
    )
    account_totals = (
        orders.join(order_totals, "order_id", "left")
        .groupBy("customer_id")
        .agg(
            count("*").alias("order_count"),
            F.sum("item_count").alias("item_count"),
            F.sum("spend").alias("spend"),
            F.min(PURCHASED_AT).alias("first_purchase_at"),
            F.max(PURCHASED_AT).alias("last_purchase_at"),
        )
    )
    return (
        account_totals.join(get_account_owners(customers), "customer_id")
        .groupBy("customer_unique_id")
        .agg(
            count("*").alias("account_count"),
            F.sum("order_count").alias("order_count"),
            total("item_count").alias("item_count"),
            sum_money("spend").alias("total_spend"),
            safe_divide(sum_money("spend"), F.sum("order_count")).alias(
                "avg_order_value"
            ),
            F.min("first_purchase_at").alias("first_purchase_at"),
            F.max("last_purchase_at").alias("last_purchase_at"),
        )
    )


def get_account_owners(customers: DataFrame) -> DataFrame:
    """Map `customer_id` to `customer_unique_id` for accounts with a known owner."""
    identified_accounts = customers.filter(isnotnull("customer_unique_id"))
    return identified_accounts.select("customer_id", "customer_unique_id")


def open_customer_dimension(lake: Lakehouse) -> KeyedTable:
    """Open the customer dimension table, which is initially empty."""
    return lake.keyed_table(
        GOLD, "customer_dimension", ["customer_id"], schema=DIMENSION_SCHEMA
    )


def load_customer_dimension(
    dimension: KeyedTable, customers: DataFrame, orders: DataFrame, batch_no: int
) -> None:
    """Upsert one batch of customer and order records into the dimension.

    A late-arriving customer, seen only in orders so far, gets a placeholder so that every order
    joins to a dimension row. The row is updated when the customer arrives, and keeps its key.
    """
    if dimension.has(batch_no):
        return
    attributes = struct("record_no", "customer_unique_id", "customer_state")
    customer_refs = union_by_name(
        [
            customers.select("customer_id", attributes.alias("arrived")),
            orders.select("customer_id"),
        ]
    ).filter(isnotnull("customer_id"))
    incoming = customer_refs.groupBy("customer_id").agg(
        F.max("arrived").alias("arrived")
    )
    existing = dimension.find(customer_refs.select("customer_id"))

    is_new = isnull("customer_key")
    is_newer = col("arrived") > attributes
    changes = incoming.join(existing, "customer_id", "left").filter(is_new | is_newer)
    new_key = surrogate_key(dimension.keys, len(dimension.batches()))
    upserts = changes.select(
        "customer_id",
        coalesce("customer_key", new_key).alias("customer_key"),
        "arrived.customer_unique_id",
        "arrived.customer_state",
        coalesce("first_batch", lit(batch_no)).alias("first_batch"),
        isnull("arrived").alias("is_placeholder"),
        coalesce("was_placeholder", isnull("arrived")).alias("was_placeholder"),
        "arrived.record_no",
    )
    dimension.merge(upserts, batch_no)


def gold_customer_spend(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Write lifetime orders and spend per unique customer, across all their accounts."""
    current = CurrentRecords(spark, data_dir)
    spend = customer_spend(current.orders, current.items, current.customers)
    return (lake or Lakehouse.scratch(spark)).write(GOLD, "customer_spend", spend)


def gold_customer_dimension(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Load new batches into the customer dimension, keeping surrogate keys stable.

    Fact tables can reference these keys even before the customer's own record arrives.
    """
    lake = lake or Lakehouse.scratch(spark)
    dimension = open_customer_dimension(lake)
    order_customers = read_raw(spark, data_dir, ORDERS).select(
        "customer_id", "batch_no"
    )
    customer_refs = union_by_name(
        [read_raw(spark, data_dir, CUSTOMERS), order_customers]
    )
    is_order = isnull("record_no")
    for batch_no, batch in lake.split_batches(customer_refs, dimension).items():
        load_customer_dimension(
            dimension, batch.filter(~is_order), batch.filter(is_order), batch_no
        )
    return dimension.publish().drop("record_no")
