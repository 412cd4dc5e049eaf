"""The order fact table and the daily backlog."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    greatest,
    isnotnull,
    when,
)

from orderlake.functions.dates import utc_date
from orderlake.functions.measures import to_money, null_to_zero
from orderlake.operators.calendar import fill_missing_days
from orderlake.silver.current import CurrentRecords
from orderlake.silver.orders import DELIVERED_AT, ESTIMATED_DELIVERY_AT, PURCHASED_AT
from orderlake.silver.reviews import has_valid_score
from orderlake.storage.lakehouse import GOLD, Lakehouse

CANCELED_STATUSES = ("canceled", "unavailable")


def order_fact(
    orders: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Build one row per order, pre-aggregating each detail table to avoid join fan-out."""
    item_totals = (
        items.repartition("order_id")
        .groupBy("order_id")
        .agg(
            count("*").alias("item_count"),
            count_distinct("seller_id").alias("seller_count"),
            F.sum("price").alias("item_value"),
            F.sum("freight_value").alias("freight_value"),
        )
    )
    payment_totals = payments.groupBy("order_id").agg(
        count("*").alias("payment_count"), F.sum("payment_value").alias("paid_value")
    )
    review_scores = (
        reviews.filter(has_valid_score())
        .groupBy("order_id")
        .agg(avg("review_score").alias("avg_review_score"))
    )
    return (
        orders.join(item_totals, "order_id", "left")
        .join(payment_totals, "order_id", "left")
        .join(review_scores, "order_id", "left")
        .select(
            "order_id",
            "customer_id",
            "order_status",
            utc_date(PURCHASED_AT).alias("purchase_date"),
            null_to_zero("item_count").alias("item_count"),
            null_to_zero("seller_count").alias("seller_count"),
            to_money("item_value").alias("item_value"),
            to_money("freight_value").alias("freight_value"),
            null_to_zero("payment_count").alias("payment_count"),
            to_money("paid_value").alias("paid_value"),
            "avg_review_score",
        )
    )


def order_backlog(orders: DataFrame) -> DataFrame:
    """Count opened, closed, open and overdue orders per day, from the first purchase to the last.

    Rather than exploding an order into one row per open day, each order emits at most four dated
    events. The open and overdue counts are running totals of the daily event counts.
    """
    is_canceled = col("order_status").isin(*CANCELED_STATUSES).eqNullSafe(True)
    open_date = col("opens")
    close_date = col("closes")
    overdue_from = col("overdue_from")
    intervals = (
        orders.filter(isnotnull(PURCHASED_AT) & ~is_canceled)
        .withColumn("opens", utc_date(PURCHASED_AT))
        .select(
            open_date,
            when(
                isnotnull(DELIVERED_AT), greatest(open_date, utc_date(DELIVERED_AT))
            ).alias("closes"),
            when(
                isnotnull(ESTIMATED_DELIVERY_AT),
                greatest(open_date, date_add(utc_date(ESTIMATED_DELIVERY_AT), 1)),
            ).alias("overdue_from"),
        )
    )
    becomes_overdue = overdue_from.isNotNull() & (
        close_date.isNull() | (close_date > overdue_from)
    )
    event_dates = {
        "opened": open_date,
        "closed": close_date,
        "fell_overdue": when(becomes_overdue, overdue_from),
        "closed_overdue": when(becomes_overdue, close_date),
    }
    events = intervals.withColumns(event_dates).unpivot(
        [], [*event_dates], "step", "backlog_date"
    )
    daily_counts = (
        events.filter(isnotnull("backlog_date"))
        .groupBy("backlog_date")
        .agg(*[count_if(col("step") == event).alias(event) for event in event_dates])
    )

    day = col("backlog_date")
    last_open_date = F.max(when(col("opened") > 0, day)).over(Window.partitionBy())
    counts_in_range = daily_counts.withColumn("last_opening", last_open_date).filter(
        day <= col("last_opening")
    )
    running_window = Window.orderBy(day).rowsBetween(Window.unboundedPreceding, 0)
    return fill_missing_days(
        counts_in_range.drop("last_opening"), "backlog_date"
    ).select(
        day,
        "opened",
        "closed",
        F.sum(col("opened") - col("closed")).over(running_window).alias("open_orders"),
        F.sum(col("fell_overdue") - col("closed_overdue"))
        .over(running_window)
        .alias("overdue_orders"),
    )


def gold_order_fact(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Write the order fact table, with item, payment and review metrics for each order."""
    current = CurrentRecords(spark, data_dir)
    fact = order_fact(current.orders, current.items, current.payments, current.reviews)
    return (lake or Lakehouse.scratch(spark)).write(GOLD, "order_fact", fact)


def gold_order_backlog(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Write daily counts of orders awaiting delivery and of overdue orders.

    Canceled and unavailable orders are excluded because they are not awaiting delivery.
    """
    backlog = order_backlog(CurrentRecords(spark, data_dir).orders)
    return (lake or Lakehouse.scratch(spark)).write(GOLD, "order_backlog", backlog)
