"""Aggregate hourly traffic from the web event stream, which is at-least-once and unordered."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, unix_micros, when

from orderlake.functions.dates import to_micros, time_bucket
from orderlake.functions.text import lower_code, null_to_unknown
from orderlake.operators.joins import union_by_name
from orderlake.sources.raw import read_raw
from orderlake.sources.schemas import BIGINT, TEXT, TIME, WEB_EVENTS, columns
from orderlake.storage.lakehouse import GOLD, SILVER, Lakehouse
from orderlake.streaming.replay import DEFAULT_REPLAY_CHUNKS, replay_table
from orderlake.streaming.runner import run_available_now, read_stream
from orderlake.streaming.seen_events import SeenEvents

TABLE = "web_traffic_hourly"
TRAFFIC_SCHEMA = columns(
    hour_start=TIME,
    event_type=TEXT,
    event_count=BIGINT,
    signed_in_events=BIGINT,
    last_received_at=TIME,
)

# Maximum delay between event time and receipt by the collector for an event to be counted.
ALLOWED_LATENESS = timedelta(hours=24)


def is_on_time(allowed_delay: timedelta) -> Column:
    """Check that an event was received on time, using its own timestamps, not stream progress."""
    event_time = col("event_time")
    delay = unix_micros("received_at") - unix_micros(event_time)
    return event_time.isNotNull() & delay.between(0, to_micros(allowed_delay))


def update_web_traffic(
    lake: Lakehouse, input_dir: str, allowed_delay: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Add all available events to the hourly counts and return the updated counts.

    An hour is updated whenever one of its events arrives, however long the file was delayed. Events
    that reached the collector late or have a future or null timestamp go to `web_events_set_aside`.
    """
    hourly = lake.keyed_table(
        GOLD, TABLE, ["hour_start", "event_type"], schema=TRAFFIC_SCHEMA
    )
    quarantine = lake.table(SILVER, "web_events_set_aside", WEB_EVENTS.schema)
    seen_events = SeenEvents(lake, "seen_traffic_events", WEB_EVENTS.schema)
    on_time = is_on_time(allowed_delay)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        events = seen_events.admit(batch_df, batch_id)
        quarantine.append(events.filter(~on_time), batch_id)
        counts = _to_traffic_counts(events.filter(on_time))
        totals = (
            union_by_name([counts, hourly.find(counts.select(*hourly.keys))])
            .groupBy(*hourly.keys)
            .agg(
                F.sum("event_count").alias("event_count"),
                F.sum("signed_in_events").alias("signed_in_events"),
                F.max("last_received_at").alias("last_received_at"),
            )
        )
        hourly.merge(totals, batch_id)

    # On-time events are only counted, so null out the columns the aggregation does not need.
    unused_cols = ("visitor_id", "product_id", "order_id", "payload")
    nulled_cols = {name: when(~on_time, col(name)) for name in unused_cols}
    events = read_stream(lake.spark, input_dir, WEB_EVENTS).withColumns(nulled_cols)
    run_available_now(events, lake.checkpoint_folder(TABLE), upsert_batch)
    lake.publish(hourly, quarantine)
    return hourly.read()


def stream_web_traffic_hourly(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    allowed_delay: timedelta = ALLOWED_LATENESS,
    num_chunks: int = DEFAULT_REPLAY_CHUNKS,
) -> DataFrame:
    """Replay the web events as a stream into hourly counts, quarantining late events."""
    lake = lake or Lakehouse.scratch(spark)
    events = read_raw(spark, data_dir, WEB_EVENTS)
    for input_dir in replay_table(lake, TABLE, events, "received_at", num_chunks):
        hourly = update_web_traffic(lake, input_dir, allowed_delay)
    return hourly


def _to_traffic_counts(events: DataFrame) -> DataFrame:
    return events.select(
        time_bucket("event_time", timedelta(hours=1)).alias("hour_start"),
        null_to_unknown(lower_code("event_type")).alias("event_type"),
        lit(1).alias("event_count"),
        isnotnull("customer_id").cast("int").alias("signed_in_events"),
        col("received_at").alias("last_received_at"),
    )
