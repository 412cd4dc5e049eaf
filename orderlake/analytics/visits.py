"""Clickstream analytics: sessionization and the purchase funnel. Crawlers are not filtered out."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    isnotnull,
    lag,
    max_by,
    struct,
    unix_micros,
    when,
)

from orderlake.functions.conditions import all_not_null
from orderlake.functions.dates import to_micros, time_bucket, utc_date
from orderlake.functions.measures import safe_divide
from orderlake.functions.text import lower_code
from orderlake.operators.joins import lookup_join, union_by_name
from orderlake.sources.raw import read_raw
from orderlake.sources.schemas import WEB_EVENTS

SESSION_GAP = timedelta(minutes=30)

# Event types in funnel order, each mapped to the output column for its visitor count.
FUNNEL_STEPS = {
    "product_view": "viewed",
    "add_to_cart": "carted",
    "checkout": "checked_out",
    "purchase": "purchased",
}


def sessions(raw_events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return one row per visitor session. Inactivity longer than `gap` ends a session.

    Events are grouped into time buckets of length `gap`, so a bucket never spans two sessions.
    The window runs over buckets rather than events to limit skew: even the busiest crawler has
    only a few dozen buckets per day.
    """
    bucketed_events = raw_events.filter(
        all_not_null(["visitor_id", "event_time"])
    ).select(
        "event_id",
        "event_time",
        "visitor_id",
        "customer_id",
        "product_id",
        lower_code("event_type").eqNullSafe("purchase").alias("is_purchase"),
        time_bucket("event_time", gap).alias("slot"),
    )
    buckets = bucketed_events.groupBy("visitor_id", "slot").agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("last")
    )
    visitor_window = Window.partitionBy("visitor_id").orderBy("slot")
    idle_micros = unix_micros("first") - unix_micros(lag("last").over(visitor_window))
    starts_session = idle_micros.isNull() | (idle_micros > to_micros(gap))
    bucket_sessions = buckets.withColumn(
        "start", when(starts_session, col("first"))
    ).select(
        "visitor_id", "slot", F.max("start").over(visitor_window).alias("session_start")
    )
    sign_in_sort_key = when(isnotnull("customer_id"), struct("event_time", "event_id"))
    return (
        lookup_join(bucketed_events.distinct(), bucket_sessions, ["visitor_id", "slot"])
        .groupBy("visitor_id", "session_start")
        .agg(
            F.max("event_time").alias("session_end"),
            count("*").alias("event_count"),
            count_distinct("product_id").alias("product_count"),
            max_by("customer_id", sign_in_sort_key).alias("customer_id"),
            bool_or("is_purchase").alias("has_purchase"),
        )
    )


def compute_funnel(
    raw_events: DataFrame, steps: Mapping[str, str] = FUNNEL_STEPS
) -> DataFrame:
    """Compute daily visitor counts for each ordered funnel step, and the overall conversion rate.

    A step is reached at the day's earliest matching event at or after the previous step. This takes
    one join and one min aggregation per step, so a visitor's events are never collected or sorted.
    """
    visit_keys = ["visitor_id", "event_date"]
    dated_events = raw_events.withColumn("event_date", utc_date("event_time"))
    events = dated_events.filter(all_not_null([*visit_keys, "event_time"]))
    step_visitors, step_results = None, []
    for event_type, step in steps.items():
        step_events = events.filter(lower_code("event_type") == event_type)
        if step_visitors is not None:
            step_events = lookup_join(
                step_events, step_visitors, visit_keys, "inner"
            ).filter("event_time >= reached_at")
        step_visitors = step_events.groupBy(*visit_keys).agg(
            F.min("event_time").alias("reached_at")
        )
        step_results.append(step_visitors.withColumnRenamed("reached_at", step))
    step_columns = list(steps.values())
    return (
        union_by_name(step_results)
        .groupBy("event_date")
        .agg(*[count(step).alias(step) for step in step_columns])
        .withColumn("conversion", safe_divide(step_columns[-1], step_columns[0]))
    )


def web_sessions(
    spark: SparkSession, data_dir: str, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Sessionize web events by visitor, using `gap` as the inactivity timeout."""
    return sessions(read_raw(spark, data_dir, WEB_EVENTS), gap)


def web_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily conversion funnel from product view to purchase."""
    return compute_funnel(read_raw(spark, data_dir, WEB_EVENTS))
