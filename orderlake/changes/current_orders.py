"""Batch upserts and rollbacks for the current orders table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, lit, struct, when

from orderlake.functions.measures import total
from orderlake.operators.deduplicate import latest
from orderlake.operators.joins import union_by_name
from orderlake.silver.orders import PURCHASED_AT
from orderlake.sources.raw import read_raw
from orderlake.sources.schemas import BIGINT, INT, ORDERS, columns
from orderlake.storage.lakehouse import BRONZE, SILVER, Lakehouse
from orderlake.storage.scratch import materialize

OUTCOMES = ("inserted", "updated", "unchanged")
MERGE_REPORT_SCHEMA = columns(
    batch_no=INT,
    **dict.fromkeys(["input_rows", "null_key_rows", *OUTCOMES, "table_rows"], BIGINT),
)


class CurrentOrders:
    """The latest record per order by `record_no`, backed by the full history in bronze.

    Merges and rollbacks are idempotent, and each writes a report.
    """

    def __init__(self, lake: Lakehouse):
        self.lake = lake
        self.bronze = lake.table(BRONZE, ORDERS.raw_table, ORDERS.raw_schema)
        self.table = lake.keyed_table(
            SILVER,
            "current_orders",
            ORDERS.keys,
            schema=ORDERS.raw_schema,
            month_of=PURCHASED_AT,
        )
        self.merges = lake.table(SILVER, "current_orders_merges", MERGE_REPORT_SCHEMA)
        self.withdrawals = lake.table(SILVER, "current_orders_withdrawals")

    def receive(self, records_df: DataFrame) -> None:
        """Append the batches that are not yet in bronze."""
        self.lake.append_batches(self.bronze, records_df)

    def rebuild(self) -> None:
        """Run a full refresh from bronze, which is faster than merging batch by batch."""
        active_df = self.bronze.read().filter(self.withdrawals.lacks("batch_no"))
        self.table.replace(latest(active_df, ORDERS.keys))

    def merge(self, batch_no: int) -> None:
        """Upsert a bronze batch and write its report. Skips merged or rolled-back batches."""
        if self.merges.has(batch_no) or self.withdrawals.has(batch_no):
            return
        batch_df = self.bronze.read_batch(batch_no)
        staged_df = materialize(self._judge(batch_df, batch_no), "order-merge")
        self.table.merge(staged_df.filter("replaces"), batch_no)
        self.merges.append(self._merge_report(batch_df, staged_df, batch_no), batch_no)

    def withdraw(self, batch_no: int) -> DataFrame:
        """Roll back a batch and return the affected orders.

        The batch remains in bronze. The rollback plan is persisted first so a rerun can apply it.
        """
        if not self.withdrawals.has(batch_no):
            self.withdrawals.append(self._plan_withdrawal(batch_no), batch_no)
        plan_df = self.withdrawals.read_batch(batch_no)
        self.table.merge(
            plan_df, f"withdraw.{batch_no}", delete_where=col("action") == "removed"
        )
        return plan_df.select(
            "order_id",
            "action",
            "withdrawn_record_no",
            col("record_no").alias("restored_record_no"),
            "customer_id",
            "order_status",
        )

    def publish(self) -> None:
        self.lake.publish(self.bronze, self.table, self.merges, self.withdrawals)

    def _judge(self, batch_df: DataFrame, batch_no: int) -> DataFrame:
        """Return the batch's latest record per order with a `replaces` flag and merge `outcome`."""
        payload = struct(*ORDERS.schema.names)
        existing_df = self.table.find(
            batch_df.select("order_id"), before=batch_no
        ).select(
            "order_id", col("record_no").alias("stored_no"), payload.alias("stored")
        )
        is_new = isnull("stored_no")
        is_newer = col("record_no") > col("stored_no")
        outcome = (
            when(is_new, "inserted")
            .when(is_newer & (payload != col("stored")), "updated")
            .otherwise("unchanged")
        )
        joined_df = latest(batch_df, ORDERS.keys).join(existing_df, "order_id", "left")
        return joined_df.select(
            *batch_df.columns,
            (is_new | is_newer).alias("replaces"),
            outcome.alias("outcome"),
        )

    def _merge_report(
        self, batch_df: DataFrame, staged_df: DataFrame, batch_no: int
    ) -> DataFrame:
        counts_df = union_by_name(
            [
                batch_df.agg(
                    count("*").alias("input_rows"),
                    count_if(isnull("order_id")).alias("null_key_rows"),
                ),
                staged_df.agg(
                    *[
                        count_if(col("outcome") == name).alias(name)
                        for name in OUTCOMES
                    ],
                    count_if(col("outcome") == "inserted").alias("table_rows"),
                ),
                self._size_before(batch_no),
            ]
        )
        sum_exprs = [total(name).alias(name) for name in counts_df.columns]
        return counts_df.agg(lit(batch_no).alias("batch_no"), *sum_exprs)

    def _size_before(self, batch_no: int) -> DataFrame:
        """Return the pre-merge row count, reusing the last merge report if no write followed it."""
        previous_batch = self.table.last_batch(before=batch_no)
        if self.merges.has(previous_batch):
            return self.merges.read_batch(previous_batch).select("table_rows")
        return self.table.read(before=batch_no).agg(count("*").alias("table_rows"))

    def _plan_withdrawal(self, batch_no: int) -> DataFrame:
        """Find the record to restore, if any, for each order last written by this batch."""
        in_batch = col("batch_no") == batch_no
        keys_df = self.bronze.read_batch(batch_no).select("order_id")
        affected_df = self.table.find(keys_df).filter(in_batch)
        fallback_df = self.bronze.find(keys_df).filter(
            self.withdrawals.lacks("batch_no") & ~in_batch
        )
        action = when(isnull("record_no"), "removed").otherwise("restored")
        return (
            affected_df.select(
                "order_id", col("record_no").alias("withdrawn_record_no")
            )
            .join(latest(fallback_df, ORDERS.keys), "order_id", "left")
            .withColumn("action", action)
        )


def silver_orders_upsert(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Upsert new batches into the current orders table and return the counts per merge."""
    orders = CurrentOrders(lake or Lakehouse.scratch(spark))
    orders.receive(read_raw(spark, data_dir, ORDERS))
    for batch_id in orders.bronze.batches():
        orders.merge(int(batch_id))
    orders.publish()
    return orders.merges.read()


def batch_rollback(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None, batch_no: int = 3
) -> DataFrame:
    """Roll back one batch in the current orders table and return the affected orders.

    Builds the table first if it does not exist.
    """
    orders = CurrentOrders(lake or Lakehouse.scratch(spark))
    if not orders.table.commits:
        orders.receive(read_raw(spark, data_dir, ORDERS))
        orders.rebuild()
    affected_df = orders.withdraw(batch_no)
    orders.publish()
    return affected_df
