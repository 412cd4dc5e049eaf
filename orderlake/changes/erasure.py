"""Erase the PII of closed accounts from the bronze copies of the raw tables.

PII is nulled during ingestion, so values of already closed accounts are never written to a file.
If an account closes later, tables that hold its PII are rewritten. The library never deletes
stored files: `list_folders_to_purge` lists the superseded versions for a retention job to remove.
The raw tables and any data that other jobs derived from them are not modified.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from orderlake.operators.deduplicate import latest
from orderlake.operators.joins import lookup_join, semi_join, union_by_name
from orderlake.sources.literal import literal_frame
from orderlake.sources.raw import read_raw
from orderlake.sources.schemas import (
    ADDRESS_COLUMNS,
    BIGINT,
    CUSTOMER_FEED,
    CUSTOMERS,
    ORDERS,
    REVIEWS,
    TEXT,
    WEB_EVENTS,
    Source,
    columns,
)
from orderlake.storage.lakehouse import BRONZE, GOLD, Lakehouse
from orderlake.storage.scratch import materialize
from orderlake.storage.tables import Table

PII_COLUMNS = {
    CUSTOMER_FEED: ADDRESS_COLUMNS,
    CUSTOMERS: (*ADDRESS_COLUMNS, "customer_unique_id"),
    WEB_EVENTS: ("visitor_id", "payload"),
    REVIEWS: ("review_comment_title", "review_comment_message"),
}

_LOG_SCHEMA = columns(table_name=TEXT, erased_values=BIGINT)


def closed_accounts(feed: DataFrame) -> DataFrame:
    """Return the `customer_id` of each account whose latest change is a delete."""
    return (
        latest(feed, ["customer_id"], "change_seq")
        .filter("op = 'D'")
        .select("customer_id")
    )


def customer_erasure(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Load the change feed, customers, events and reviews to bronze, erasing closed accounts' PII.

    No rows are deleted; only PII columns are set to null. A review belongs to every account
    referenced by any record of its order. Returns a per-table report, also stored for audit, in
    which `erased_values` is cumulative across runs. The job is resumable and idempotent.
    """
    lake = lake or Lakehouse.scratch(spark)
    log = lake.table(GOLD, "erasure_log", _LOG_SCHEMA)
    reports = lake.table(GOLD, "erasure_reports")
    run_no = len(reports.commits) + 1
    feed = union_by_name(
        [
            read_raw(spark, data_dir, CUSTOMER_FEED),
            _open_bronze_table(lake, CUSTOMER_FEED).read(),
        ]
    )
    closed_account_ids = materialize(closed_accounts(feed), "closed-accounts")
    affected_orders = semi_join(
        read_raw(spark, data_dir, ORDERS), closed_account_ids, ["customer_id"]
    )
    affected_orders = materialize(
        affected_orders.select("order_id").distinct(), "closed-orders"
    )
    tables = [
        _PiiTable(
            lake, source, affected_orders if source is REVIEWS else closed_account_ids
        )
        for source in PII_COLUMNS
    ]
    for table in tables:
        table.update(read_raw(spark, data_dir, table.source), log, run_no)

    count_columns = ["row_count", "matched_rows", "erased_values", "remaining_values"]
    totals = [coalesce(F.sum(name), lit(0)).alias(name) for name in count_columns]
    metrics = union_by_name([log.read(), *(table.counts() for table in tables)])
    report = materialize(metrics.groupBy("table_name").agg(*totals), "erasure-report")
    if not reports.commits or not report.exceptAll(reports.read()).isEmpty():
        reports.replace(report, run_no)
    return reports.publish()


def list_folders_to_purge(lake: Lakehouse) -> list[str]:
    """List superseded folders that still hold erased PII. Delete the Parquet files, not markers."""
    tables = [_open_bronze_table(lake, source) for source in PII_COLUMNS]
    return [folder for table in tables for folder in table.superseded_folders()]


def _open_bronze_table(lake: Lakehouse, source: Source) -> Table:
    return lake.table(BRONZE, source.raw_table, source.raw_schema)


class _PiiTable:
    """A bronze table whose PII is erased in rows matching `closed`, a one-column key DataFrame."""

    def __init__(self, lake: Lakehouse, source: Source, closed: DataFrame):
        self.source = source
        self._lake = lake
        self._table = _open_bronze_table(lake, source)
        self._closed = closed
        self._personal = PII_COLUMNS[source]

    def update(self, raw_df: DataFrame, log: Table, run_no: int) -> None:
        """Erase stored PII and append new raw rows with erasure applied, writing the log first."""
        table_name = self.source.raw_table
        stored_df = self._table.read()
        new_df = self._unseen(raw_df)
        (_, stored_pii_count), (new_row_count, new_pii_count) = map(
            self._to_erase, (stored_df, new_df)
        )
        if stored_pii_count or new_pii_count:
            entry = literal_frame(
                self._lake.spark,
                [(table_name, stored_pii_count + new_pii_count)],
                _LOG_SCHEMA,
            )
            log.append(entry, f"{run_no}.{table_name}")
        if stored_pii_count:
            self._table.replace(self._erased(stored_df))
        if new_row_count and "batch_no" in raw_df.columns:
            self._lake.append_batches(self._table, self._erased(new_df))
        elif new_row_count or not self._table.commits:
            self._table.append(self._erased(new_df), f"part-{len(self._table.commits)}")
        self._table.publish()

    def counts(self) -> DataFrame:
        """Return the report metrics that can be computed from the stored table."""
        return self._marked(self._table.read()).select(
            lit(self.source.raw_table).alias("table_name"),
            count("*").alias("row_count"),
            count("is_closed").alias("matched_rows"),
            self._values_where(lit(True)).alias("remaining_values"),
        )

    def _unseen(self, raw_df: DataFrame) -> DataFrame:
        if "batch_no" in raw_df.columns:
            return raw_df.filter(self._table.lacks("batch_no"))
        return raw_df.join(self._table.read(), list(self.source.keys), "left_anti")

    def _to_erase(self, df: DataFrame) -> tuple[int, int]:
        """Return the total row count and the number of non-null PII values of closed accounts."""
        pii_count = self._values_where(col("is_closed"))
        return self._marked(df).select(count("*"), pii_count).first()

    def _erased(self, df: DataFrame) -> DataFrame:
        redacted_columns = {
            name: when(isnull("is_closed"), col(name)) for name in self._personal
        }
        return self._marked(df).withColumns(redacted_columns).drop("is_closed")

    def _marked(self, df: DataFrame) -> DataFrame:
        return lookup_join(
            df, self._closed.withColumn("is_closed", lit(True)), self._closed.columns
        )

    def _values_where(self, condition: Column) -> Column:
        return sum(count_if(condition & isnotnull(name)) for name in self._personal)
