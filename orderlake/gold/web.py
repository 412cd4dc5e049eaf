"""The web traffic mart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from orderlake.functions.text import null_to_unknown
from orderlake.silver.current import CurrentRecords
from orderlake.storage.lakehouse import GOLD, Lakehouse


def web_events_daily(events: DataFrame) -> DataFrame:
    """Count events and exact distinct visitors, customers and products by date and event type."""
    return events.groupBy(
        "event_date", null_to_unknown("event_type").alias("event_type")
    ).agg(
        count("*").alias("event_count"),
        count_distinct("visitor_id").alias("visitor_count"),
        count_distinct("customer_id").alias("customer_count"),
        count_distinct("product_id").alias("product_count"),
    )


def gold_web_events_daily(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Write daily web activity by event type to the gold layer, with dates based on event time."""
    daily = web_events_daily(CurrentRecords(spark, data_dir).web_events)
    return (lake or Lakehouse.scratch(spark)).write(GOLD, "web_events_daily", daily)
