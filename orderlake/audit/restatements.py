"""Point-in-time monthly sales as of each batch.

Recomputing the mart for each batch would scan the history once per batch. Instead, records are
converted to deltas and summed cumulatively. Every window runs over rows pre-aggregated to one per
batch, so window partitions do not grow with the record count of a hot key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    struct,
    when,
)

from orderlake.functions.conditions import all_not_null
from orderlake.functions.dates import utc_month
from orderlake.functions.measures import to_money, sum_money, null_to_zero, total
from orderlake.operators.joins import union_by_name
from orderlake.silver.orders import PURCHASED_AT
from orderlake.sources.raw import list_batch_numbers, read_raw
from orderlake.sources.schemas import ITEMS, ORDERS


def build_restatement_history(
    order_records: DataFrame, item_records: DataFrame
) -> DataFrame:
    """Return each sales month's item count, revenue and revenue change as of each batch.

    When a batch removes all of a month's items, that month gets a final row with zero totals.
    """
    deltas = _compute_monthly_deltas(
        _build_order_states(order_records, _compute_item_deltas(item_records))
    )
    month_window = _batch_window("sales_month")
    running_totals = deltas.select(
        "*",
        F.sum("items").over(month_window).alias("item_count"),
        to_money(F.sum("revenue").over(month_window)).alias("gross_revenue"),
        lead("batch_no").over(month_window).alias("next_change"),
    )
    batches = lit(list_batch_numbers(order_records, item_records)).cast("array<int>")
    start = col("batch_no")
    end = col("next_change")
    effective_batches = F.filter(
        batches, lambda batch: (batch >= start) & (end.isNull() | (batch < end))
    )
    is_change_batch = col("as_of_batch") == start
    return (
        running_totals.withColumn("as_of_batch", explode(effective_batches))
        .filter((col("item_count") > 0) | (is_change_batch & (col("items") < 0)))
        .select(
            "as_of_batch",
            "sales_month",
            "item_count",
            "gross_revenue",
            to_money(when(is_change_batch, col("revenue"))).alias("revenue_change"),
        )
    )


def sales_restatement_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly sales as of each batch.

    Use this to explain differences between previously published and current figures.
    """
    return build_restatement_history(
        read_raw(spark, data_dir, ORDERS), read_raw(spark, data_dir, ITEMS)
    )


def _batch_window(*keys: str) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("batch_no")


def _latest_per_batch(
    records: DataFrame, keys: Sequence[str], value: Column
) -> DataFrame:
    """Return the highest `record_no` and its `value` per key and batch, as a `record` struct."""
    record = struct("record_no", value.alias("value"))
    keyed_records = records.filter(all_not_null(keys))
    return keyed_records.groupBy(*keys, "batch_no").agg(F.max(record).alias("record"))


def _compute_item_deltas(item_records: DataFrame) -> DataFrame:
    """Compute the `items` and `revenue` deltas per order and batch."""
    item_window = _batch_window(*ITEMS.keys)
    prices = _latest_per_batch(
        item_records, ITEMS.keys, null_to_zero("price")
    ).withColumn("price", F.max("record").over(item_window)["value"])
    return (
        prices.withColumn("old_price", lag("price").over(item_window))
        .groupBy("order_id", "batch_no")
        .agg(
            count_if(isnull("old_price")).alias("items"),
            sum_money(col("price") - null_to_zero("old_price")).alias("revenue"),
        )
    )


def _build_order_states(order_records: DataFrame, item_deltas: DataFrame) -> DataFrame:
    """Return each order version's month, item count and revenue, with its effective batch range."""
    order_months = _latest_per_batch(
        order_records, ORDERS.keys, utc_month(PURCHASED_AT)
    )
    order_window = _batch_window("order_id")
    return (
        union_by_name([order_months, item_deltas])
        .select(
            F.max("record").over(order_window)["value"].alias("sales_month"),
            F.sum("items").over(order_window).alias("items"),
            F.sum("revenue").over(order_window).alias("revenue"),
            col("batch_no").alias("from_batch"),
            lead("batch_no").over(order_window).alias("until_batch"),
        )
        .filter(all_not_null(["sales_month", "items"]))
    )


def _compute_monthly_deltas(order_states: DataFrame) -> DataFrame:
    """Compute the net delta per month and batch.

    Each order state is added at `from_batch` and subtracted at `until_batch`.
    """
    signed_states = order_states.selectExpr(
        "*", "stack(2, from_batch, 1, until_batch, -1) AS (batch_no, sign)"
    )
    sign = col("sign")
    return (
        signed_states.filter(isnotnull("batch_no"))
        .groupBy("sales_month", "batch_no")
        .agg(
            total(sign * col("items")).alias("items"),
            sum_money(sign * col("revenue")).alias("revenue"),
        )
    )
