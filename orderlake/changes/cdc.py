"""Change data capture for the customer table: capturing, applying and auditing changes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from orderlake.concurrency import run_concurrently
from orderlake.operators.deduplicate import latest
from orderlake.operators.keys import count_rows_per_key
from orderlake.operators.sequences import Sequences, min_following, previous
from orderlake.operators.snapshots import DELETE, INSERT, UPDATE, diff_snapshots
from orderlake.sources.raw import read_raw
from orderlake.sources.schemas import (
    ADDRESS_COLUMNS,
    BIGINT,
    CUSTOMER_FEED,
    CUSTOMERS,
    FLAG,
    TEXT,
    TIME,
    columns,
)
from orderlake.storage.lakehouse import SILVER, Lakehouse
from orderlake.storage.tables import Batch

REPLICA_SCHEMA = columns(
    customer_id=TEXT,
    **dict.fromkeys(ADDRESS_COLUMNS, TEXT),
    is_deleted=FLAG,
    last_change_seq=BIGINT,
    last_changed_at=TIME,
)


def is_delete() -> Column:
    """Return whether a change is a delete. All other operations set the full address."""
    return col("op") == DELETE


class CustomerReplica:
    """A persisted replica of customer addresses, kept in sync with the change log.

    The highest `change_seq` takes precedence, so batches can be replayed or applied out of order.
    Deleted customers are kept as tombstones so that older changes cannot reinsert them.
    """

    def __init__(self, lake: Lakehouse, name: str = "customer_addresses"):
        self.table = lake.keyed_table(
            SILVER,
            name,
            ["customer_id"],
            version="last_change_seq",
            schema=REPLICA_SCHEMA,
        )

    def seed(self, snapshot_df: DataFrame) -> None:
        """Load the initial snapshot of one row per customer, once. Any change supersedes it."""
        df = snapshot_df.select(
            "customer_id", *ADDRESS_COLUMNS, lit(False).alias("is_deleted")
        )
        self.table.merge(df.to(REPLICA_SCHEMA), "snapshot")

    def apply(self, changes_df: DataFrame, batch_id: Batch) -> None:
        """Merge one batch of the change log."""
        updates_df = latest(changes_df, ["customer_id"], "change_seq").select(
            "customer_id",
            *[when(~is_delete(), col(name)).alias(name) for name in ADDRESS_COLUMNS],
            is_delete().alias("is_deleted"),
            col("change_seq").alias("last_change_seq"),
            col("changed_at").alias("last_changed_at"),
        )
        self.table.merge(updates_df, batch_id)


def audit_feed(feed_df: DataFrame) -> DataFrame:
    """Report duplicates, late changes and operations invalid for the customer's state per batch."""
    changes_df = count_rows_per_key(
        feed_df, ["customer_id", "change_seq", "op", "batch_no"]
    )
    sequences = Sequences.measure(feed_df, ["customer_id"], "change_seq")
    op, batch_no = col("op"), col("batch_no")
    was_live = (col("previous_op") != DELETE).eqNullSafe(True)
    return (
        sequences.scan(
            changes_df,
            previous_op=previous(op),
            first_successor=min_following(batch_no),
        )
        .groupBy("batch_no")
        .agg(
            F.sum("row_count").alias("row_count"),
            count("*").alias("change_count"),
            count_if(op == INSERT).alias("insert_count"),
            count_if(op == UPDATE).alias("update_count"),
            count_if(op == DELETE).alias("delete_count"),
            count_if(col("first_successor") < batch_no).alias("late_changes"),
            count_if((op == INSERT) & was_live).alias("inserts_on_live"),
            count_if(op.isin(UPDATE, DELETE) & ~was_live).alias("changes_on_absent"),
        )
    )


def cdc_capture(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Write the changes needed to reconcile the customer snapshot with the change log.

    The result is empty if the two sources match.
    """
    snapshot_df = latest(read_raw(spark, data_dir, CUSTOMERS), CUSTOMERS.keys)
    latest_feed_df = latest(
        read_raw(spark, data_dir, CUSTOMER_FEED), CUSTOMERS.keys, "change_seq"
    )
    changes_df = diff_snapshots(
        snapshot_df.select("customer_id", *ADDRESS_COLUMNS),
        latest_feed_df.filter(~is_delete()).select("customer_id", *ADDRESS_COLUMNS),
        CUSTOMERS.keys,
    )
    return (lake or Lakehouse.scratch(spark)).write(
        SILVER, "customer_changes", changes_df
    )


def cdc_apply(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Seed the replica from the customer snapshot and apply the change log.

    Deleted customers remain in the result with `is_deleted` set.
    """
    lake = lake or Lakehouse.scratch(spark)
    replica = CustomerReplica(lake)
    _, batches = run_concurrently(
        spark,
        [
            lambda: replica.seed(
                latest(read_raw(spark, data_dir, CUSTOMERS), CUSTOMERS.keys)
            ),
            lambda: lake.split_batches(
                read_raw(spark, data_dir, CUSTOMER_FEED), replica.table
            ),
        ],
    )
    for batch_no, changes_df in batches.items():
        replica.apply(changes_df, batch_no)
    return replica.table.publish().drop("last_changed_at")


def cdc_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicates, late-arriving changes and invalid operations in each CDC batch.

    Change log consumers handle all three silently, so this audit makes them visible.
    """
    return audit_feed(read_raw(spark, data_dir, CUSTOMER_FEED))
