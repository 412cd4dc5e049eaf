"""Approximate reports based on sketches, whose size and shuffle cost do not grow with the input."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    date_format,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
    when,
)

from orderlake.functions.conditions import all_not_null
from orderlake.functions.dates import elapsed_seconds, utc_date
from orderlake.operators.sketches import build_hll_sketches, estimate_distinct_count
from orderlake.silver.current import CurrentRecords
from orderlake.silver.orders import DELIVERED_AT, PURCHASED_AT, was_delivered
from orderlake.sources.raw import read_raw
from orderlake.sources.schemas import ORDERS, WEB_EVENTS
from orderlake.storage.lakehouse import SILVER, Lakehouse

# Standard errors of the approximate distinct counts.
KEY_COUNT_ERROR = 0.005
VISITOR_COUNT_ERROR = 0.01

DELIVERY_PERCENTILES = (50, 90, 99)

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000


def build_batch_sketches(order_records: DataFrame) -> DataFrame:
    """Return one row per batch with `row_count` and HLL sketches of `orders` and `customers`."""
    sketch_columns = {"orders": "order_id", "customers": "customer_id"}
    return build_hll_sketches(
        order_records, ["batch_no"], sketch_columns, KEY_COUNT_ERROR
    )


def estimate_cumulative_distinct_keys(sketches: DataFrame) -> DataFrame:
    """Estimate per-batch and cumulative distinct key counts using only the batch sketches."""
    cumulative_window = Window.orderBy("batch_no").rowsBetween(
        Window.unboundedPreceding, 0
    )
    sketch_columns = ("orders", "customers")
    return sketches.select(
        "batch_no",
        "row_count",
        *[
            hll_sketch_estimate(name).alias(f"{name}_in_batch")
            for name in sketch_columns
        ],
        *[
            hll_sketch_estimate(hll_union_agg(name).over(cumulative_window)).alias(
                f"{name}_to_date"
            )
            for name in sketch_columns
        ],
    )


def estimate_active_visitors(
    events: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct visitors over each trailing window, for every day that has events."""
    visits = events.filter(all_not_null(["visitor_id", "event_time"])).withColumn(
        "day", utc_date("event_time")
    )
    daily_sketches = build_hll_sketches(
        visits, ["day"], {"visitors": "visitor_id"}, VISITOR_COUNT_ERROR
    )
    age = col("age")
    estimates = [
        estimate_distinct_count(when(age < days, col("visitors"))).alias(
            f"visitors_{days}d"
        )
        for days in window_days
    ]
    return (
        daily_sketches.withColumn(
            "age", explode(sequence(lit(0), lit(max(window_days) - 1)))
        )
        .groupBy(date_add("day", age).alias("event_date"))
        .agg(*estimates, F.min(age).alias("youngest"))
        .filter("youngest = 0")
        .drop("youngest")
    )


def estimate_delivery_percentiles(orders: DataFrame) -> DataFrame:
    """Estimate purchase-to-delivery time percentiles in seconds, per month and overall (`all`)."""
    durations = orders.filter(was_delivered()).select(
        date_format(utc_date(PURCHASED_AT), "yyyy-MM").alias("month"),
        elapsed_seconds(PURCHASED_AT, DELIVERED_AT).alias("seconds"),
    )
    quantiles = [percentile / 100 for percentile in DELIVERY_PERCENTILES]
    monthly_rollup = durations.rollup("month").agg(
        count("*").alias("order_count"),
        percentile_approx("seconds", quantiles, PERCENTILE_ACCURACY).alias(
            "percentiles"
        ),
    )
    return monthly_rollup.select(
        coalesce("month", lit("all")).alias("purchase_month"),
        "order_count",
        *[
            col("percentiles")[idx].alias(f"p{percentile}_seconds")
            for idx, percentile in enumerate(DELIVERY_PERCENTILES)
        ],
    )


def approx_distinct_keys(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Estimate per-batch and cumulative distinct counts of orders and customers.

    Sketches are stored per batch, so subsequent runs read only new batches.
    """
    lake = lake or Lakehouse.scratch(spark)
    orders = read_raw(spark, data_dir, ORDERS)
    sketch_table = lake.table(
        SILVER, "order_key_sketches", build_batch_sketches(orders).schema
    )
    lake.append_batches(
        sketch_table,
        build_batch_sketches(orders.filter(sketch_table.lacks("batch_no"))),
    )
    return estimate_cumulative_distinct_keys(sketch_table.publish())


def approx_active_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, trailing 7-day and trailing 30-day active visitors.

    Daily sketches are merged because exact counts would shuffle each visit 30 times.
    """
    return estimate_active_visitors(read_raw(spark, data_dir, WEB_EVENTS))


def approx_delivery_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 delivery times, by month and overall."""
    return estimate_delivery_percentiles(CurrentRecords(spark, data_dir).orders)
