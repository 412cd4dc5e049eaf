"""SCD Type 2 customer dimensions: full builds, incremental merges and point-in-time joins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from orderlake.changes.cdc import is_delete
from orderlake.functions.text import normalize_code
from orderlake.operators.deduplicate import latest
from orderlake.operators.history import as_of_join, build_scd2_history
from orderlake.operators.sequences import Sequences
from orderlake.operators.snapshots import diff_snapshots
from orderlake.silver.orders import PURCHASED_AT
from orderlake.sources.raw import read_raw
from orderlake.sources.schemas import (
    ADDRESS_COLUMNS,
    CUSTOMER_FEED,
    FLAG,
    ORDERS,
    TEXT,
    TIME,
    columns,
)
from orderlake.storage.lakehouse import BRONZE, GOLD, Lakehouse
from orderlake.storage.scratch import materialize

STATE_HISTORY_SCHEMA = columns(
    customer_id=TEXT, state=TEXT, valid_from=TIME, valid_to=TIME, is_current=FLAG
)


def build_address_history(feed_df: DataFrame) -> DataFrame:
    """Build each customer's SCD Type 2 address history with validity intervals."""
    timelines = Sequences.measure(feed_df, ["customer_id"], "changed_at")
    return build_scd2_history(
        feed_df, timelines, ADDRESS_COLUMNS, "change_seq", is_delete()
    )


def join_address_at_purchase(orders_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Join each order to its customer's address as of the purchase time, if one existed."""
    is_live = ~is_delete()
    versions_df = latest(feed_df, ["customer_id", "changed_at"], "change_seq").select(
        "customer_id",
        "changed_at",
        is_live.alias("has_version"),
        *[when(is_live, col(name)).alias(name) for name in ADDRESS_COLUMNS],
    )
    purchases_df = materialize(
        orders_df.select("order_id", "customer_id", PURCHASED_AT), "purchases"
    )
    timestamps_df = feed_df.select("customer_id", "changed_at").union(
        purchases_df.drop("order_id")
    )
    timelines = Sequences.measure(timestamps_df.dropna(), ["customer_id"], "changed_at")
    return as_of_join(purchases_df, PURCHASED_AT, versions_df, timelines).fillna(
        {"has_version": False}
    )


class StateHistory:
    """A persisted SCD Type 2 dimension tracking each customer's state.

    A late-arriving change can split a version, remove one, or make a no-op change take effect. The
    full change log is therefore kept in bronze, and each batch uses it to rebuild the history of
    the affected customers. Only versions that differ are written.
    """

    def __init__(self, lake: Lakehouse):
        self.lake = lake
        self.log = lake.table(BRONZE, CUSTOMER_FEED.raw_table, CUSTOMER_FEED.schema)
        self.dimension = lake.keyed_table(
            GOLD,
            "customer_state_history",
            ["customer_id", "valid_from"],
            schema=STATE_HISTORY_SCHEMA,
        )

    def merge_new_batches(self, feed_df: DataFrame) -> DataFrame:
        """Merge unprocessed batches one at a time and return the updated dimension."""
        self.lake.append_batches(self.log, feed_df)
        pending = [
            batch_id
            for batch_id in self.log.batches()
            if not self.dimension.has(batch_id)
        ]
        if pending:
            timelines = Sequences.measure(
                self.log.read(), ["customer_id"], "changed_at"
            )
        for batch_id in pending:
            self._merge(batch_id, timelines)
        return self.dimension.publish()

    def _merge(self, batch_id: str, timelines: Sequences) -> None:
        # Data erasure may have rewritten the log, so filter its current contents for the batch.
        batch_df = self.log.read().filter(col("batch_no") == int(batch_id))
        keys_df = batch_df.select("customer_id")
        changes_df = (
            self.log.find(keys_df)
            .filter(~self.dimension.lacks("batch_no"))
            .union(batch_df)
        )
        rebuilt_df = build_scd2_history(
            changes_df.withColumn("state", normalize_code("customer_state")),
            timelines,
            ["state"],
            "change_seq",
            is_delete(),
        )
        diff_df = diff_snapshots(
            self.dimension.find(keys_df),
            rebuilt_df.drop("version_no"),
            self.dimension.keys,
        )
        self.dimension.merge(diff_df, batch_id, delete_where=is_delete())


def scd2_history(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Write each customer's SCD Type 2 address history to gold.

    This lets past orders be reported under the address that was valid at the time.
    """
    history_df = build_address_history(read_raw(spark, data_dir, CUSTOMER_FEED))
    return (lake or Lakehouse.scratch(spark)).write(
        GOLD, "customer_address_history", history_df
    )


def scd2_incremental_merge(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Incrementally merge new batches into the customer state history.

    The result is identical to a full rebuild from the change log.
    """
    history = StateHistory(lake or Lakehouse.scratch(spark))
    return history.merge_new_batches(read_raw(spark, data_dir, CUSTOMER_FEED))


def scd2_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each order's customer address as of the purchase time.

    Joining the current address instead would reattribute past sales whenever a customer moves.
    """
    orders_df = latest(read_raw(spark, data_dir, ORDERS), ORDERS.keys)
    return join_address_at_purchase(orders_df, read_raw(spark, data_dir, CUSTOMER_FEED))
