"""Data arrival checks: early- or late-arriving order details and daily volume anomalies."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, when

from orderlake.functions.conditions import all_not_null
from orderlake.functions.dates import utc_date
from orderlake.functions.measures import total
from orderlake.operators.calendar import fill_missing_days
from orderlake.operators.joins import union_by_name
from orderlake.operators.keys import count_rows_per_key
from orderlake.silver.current import CurrentRecords
from orderlake.silver.orders import PURCHASED_AT
from orderlake.sources.raw import read_raw
from orderlake.sources.schemas import ITEMS, ORDERS, PAYMENTS


def compute_arrival_lags(
    details: DataFrame, keys: Sequence[str], orders: DataFrame
) -> DataFrame:
    """Count the keys first seen in each batch, split by arrival relative to their parent order."""
    keyed_details = details.filter(all_not_null(keys))
    arrivals = keyed_details.groupBy(*keys).agg(F.min("batch_no").alias("batch_no"))
    order_arrivals = orders.groupBy("order_id").agg(
        F.min("batch_no").alias("order_batch")
    )
    lag = col("batch_no") - col("order_batch")
    new_keys = col("row_count")
    return (
        count_rows_per_key(arrivals, ["order_id", "batch_no"])
        .join(order_arrivals, "order_id", "left")
        .groupBy("batch_no")
        .agg(
            F.sum(new_keys).alias("new_keys"),
            total(when(lag < 0, new_keys)).alias("before_order"),
            total(when(lag == 0, new_keys)).alias("with_order"),
            total(when(lag > 0, new_keys)).alias("after_order"),
            total(when(lag.isNull(), new_keys)).alias("no_order"),
            F.max(lag).alias("max_lag"),
        )
    )


def count_orders_per_day(orders: DataFrame) -> DataFrame:
    """Return `order_count` per `order_date`, omitting days with no orders."""
    dated_orders = orders.filter(isnotnull(PURCHASED_AT))
    return dated_orders.groupBy(utc_date(PURCHASED_AT).alias("order_date")).agg(
        count("*").alias("order_count")
    )


def detect_volume_anomalies(
    orders: DataFrame,
    baseline_days: int = 28,
    high: Fraction | float = Fraction(2),
    low: Fraction | float = Fraction(1, 3),
) -> DataFrame:
    """Flag days whose order count is above `high` or below `low` times the trailing daily mean."""
    high = Fraction(str(high)).limit_denominator()
    low = Fraction(str(low)).limit_denominator()
    baseline_window = Window.orderBy("order_date").rowsBetween(-baseline_days, -1)
    has_full_baseline = count("*").over(baseline_window) == baseline_days
    daily_counts = fill_missing_days(
        count_orders_per_day(orders), "order_date"
    ).withColumn(
        "recent", when(has_full_baseline, F.sum("order_count").over(baseline_window))
    )
    # Compare integers to avoid rounding errors, so a count exactly at a threshold is normal.
    baseline_total = col("recent")
    scaled_count = col("order_count") * baseline_days
    flag = (
        when(baseline_total.isNull(), "warmup")
        .when(scaled_count * high.denominator > baseline_total * high.numerator, "high")
        .when(scaled_count * low.denominator < baseline_total * low.numerator, "low")
        .otherwise("normal")
    )
    return daily_counts.withColumns(
        {"baseline": baseline_total / baseline_days, "flag": flag}
    ).drop("recent")


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per batch, the items and payments that arrived before, with or after their order.

    The maximum lag indicates how long a day's metrics remain subject to change.
    """
    orders = read_raw(spark, data_dir, ORDERS)
    return union_by_name(
        compute_arrival_lags(
            read_raw(spark, data_dir, source), source.keys, orders
        ).select(lit(source.raw_table).alias("source_table"), "*")
        for source in (ITEMS, PAYMENTS)
    )


def order_volume_anomalies(
    spark: SparkSession,
    data_dir: str,
    baseline_days: int = 28,
    high: Fraction | float = Fraction(2),
    low: Fraction | float = Fraction(1, 3),
) -> DataFrame:
    """Compare daily order counts with a trailing baseline to detect missing or duplicate loads.

    Days with no orders are included, since they are the most likely to indicate a problem.
    """
    return detect_volume_anomalies(
        CurrentRecords(spark, data_dir).orders, baseline_days, high, low
    )
