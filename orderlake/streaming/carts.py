"""Detect abandoned carts in the web event stream.

An add-to-cart event is abandoned if its visitor makes no purchase within the timeout. Recent carts
are buffered in a state table until every purchase that could convert them should have arrived.
Files may still arrive out of order: a late cart is evaluated immediately, and a late purchase
retracts the carts it converts.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnotnull,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
)

from orderlake.functions.dates import (
    to_micros,
    distinct_month_keys,
    time_bucket,
    utc_date,
)
from orderlake.functions.text import lower_code
from orderlake.operators.joins import lookup_join, union_by_name
from orderlake.sources.raw import read_raw
from orderlake.sources.schemas import BIGINT, FLAG, TEXT, TIME, WEB_EVENTS, columns
from orderlake.storage.lakehouse import GOLD, SILVER, Lakehouse
from orderlake.streaming.replay import DEFAULT_REPLAY_CHUNKS, replay_table
from orderlake.streaming.runner import run_available_now, read_stream
from orderlake.streaming.seen_events import SeenEvents, collect_distinct_dates
from orderlake.streaming.web_traffic import ALLOWED_LATENESS, is_on_time

TABLE = "abandoned_carts"
ABANDONMENT_TIMEOUT = timedelta(minutes=60)

_CART_FIELDS = dict(
    event_id=BIGINT, visitor_id=TEXT, customer_id=TEXT, product_id=TEXT, event_time=TIME
)
CART_SCHEMA = columns(**_CART_FIELDS)
EVENT_SCHEMA = columns(**_CART_FIELDS, received_at=TIME, is_purchase=FLAG)


def find_abandoned_carts(
    carts: DataFrame, purchases: DataFrame, timeout: timedelta
) -> DataFrame:
    """Return carts with no purchase by the same visitor in the next `timeout` (bounds inclusive).

    With time buckets of that length, only the last purchase in a cart's bucket and the first in
    the next can matter. Each cart therefore joins to one aggregated row, not to every purchase.
    """
    event_micros = unix_micros("event_time")
    bucket = unix_micros(time_bucket("event_time", timeout))
    same_bucket_purchases = purchases.withColumns(
        {"slot": bucket, "in_own_slot": event_micros}
    )
    next_bucket_purchases = purchases.withColumns(
        {"slot": bucket - to_micros(timeout), "in_next": event_micros}
    )
    purchase_bounds = (
        union_by_name([same_bucket_purchases, next_bucket_purchases])
        .groupBy("visitor_id", "slot")
        .agg(
            F.max("in_own_slot").alias("in_own_slot"), F.min("in_next").alias("in_next")
        )
    )
    deadline = event_micros + to_micros(timeout)
    is_converted = (col("in_own_slot") >= event_micros) | (col("in_next") <= deadline)
    joined = lookup_join(
        carts.withColumn("slot", bucket), purchase_bounds, ["visitor_id", "slot"]
    )
    return joined.filter(~is_converted.eqNullSafe(True)).select(*carts.columns)


class AbandonedCartDetector:
    """Writes each abandoned cart to `abandoned_carts` exactly once, even across restarts."""

    def __init__(
        self,
        lake: Lakehouse,
        waiting_time: timedelta = ABANDONMENT_TIMEOUT,
        allowed_delay: timedelta = ALLOWED_LATENESS,
    ):
        self.lake = lake
        self.waiting_time = waiting_time
        self.allowed_delay = allowed_delay
        self.seen = SeenEvents(lake, "seen_cart_events", EVENT_SCHEMA)
        self.waiting = lake.table(SILVER, "waiting_cart_events", CART_SCHEMA)
        self.abandoned = lake.keyed_table(
            GOLD, TABLE, ["event_id"], schema=CART_SCHEMA, month_of="event_time"
        )

    def follow(self, input_dir: str) -> DataFrame:
        """Process all available events and return the abandoned carts detected so far."""
        event_type = lower_code("event_type")
        cart_events = (
            read_stream(self.lake.spark, input_dir, WEB_EVENTS)
            .filter(
                event_type.isin("add_to_cart", "purchase") & isnotnull("visitor_id")
            )
            .filter(is_on_time(self.allowed_delay))
            .withColumn("is_purchase", event_type == "purchase")
            .select(*EVENT_SCHEMA.names)
        )
        run_available_now(cart_events, self.lake.checkpoint_folder(TABLE), self._take)
        return self.abandoned.publish()

    def finish(self) -> DataFrame:
        """Evaluate all pending carts at the end of the stream and return all abandoned carts."""
        last_batch_id = self.waiting.last_batch().removeprefix("end.")
        carts = self.waiting.read()
        batch_id = f"end.{last_batch_id}"
        self.abandoned.merge(self._unsettled(carts), batch_id)
        self.waiting.replace(carts.limit(0), batch_id)
        return self.abandoned.publish()

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        new_events = self.seen.admit(batch_df, batch_id)
        purchases = new_events.filter("is_purchase")
        new_carts = new_events.filter("NOT is_purchase").select(*CART_SCHEMA.names)
        carts = self.waiting.read(before=batch_id).union(new_carts)
        (max_received_micros,) = new_events.agg(
            F.max(unix_micros("received_at"))
        ).first()
        deadline = unix_micros("event_time") + to_micros(
            self.allowed_delay + self.waiting_time
        )
        is_expired = (
            lit(False)
            if max_received_micros is None
            else deadline < max_received_micros
        )

        dates = _dates_in_offset_range(purchases, -self.waiting_time, timedelta(0))
        reported = self.abandoned.read(batch_id, distinct_month_keys(dates))
        converted = reported.subtract(
            find_abandoned_carts(reported, purchases, self.waiting_time)
        )
        changes = union_by_name(
            [
                self._unsettled(carts.filter(is_expired)),
                converted.withColumn("gone", lit(True)),
            ]
        )
        self.abandoned.merge(changes, batch_id, delete_where=col("gone"))
        self.waiting.replace(carts.filter(~is_expired), batch_id)

    def _unsettled(self, carts: DataFrame) -> DataFrame:
        dates = _dates_in_offset_range(
            carts, timedelta(0), self.waiting_time + self.allowed_delay
        )
        purchases = self.seen.received_on(dates).filter("is_purchase")
        return find_abandoned_carts(carts, purchases, self.waiting_time)


def stream_abandoned_carts(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    waiting_time: timedelta = ABANDONMENT_TIMEOUT,
    allowed_delay: timedelta = ALLOWED_LATENESS,
    num_chunks: int = DEFAULT_REPLAY_CHUNKS,
) -> DataFrame:
    """Replay the web events as a stream and store the abandoned carts.

    Each cart is written exactly once, so the table can drive reminders.
    """
    lake = lake or Lakehouse.scratch(spark)
    detector = AbandonedCartDetector(lake, waiting_time, allowed_delay)
    events = read_raw(spark, data_dir, WEB_EVENTS)
    for input_dir in replay_table(lake, TABLE, events, "received_at", num_chunks):
        detector.follow(input_dir)
    return detector.finish()


def _dates_in_offset_range(
    events: DataFrame, start: timedelta, end: timedelta
) -> list[date]:
    """Return the distinct dates from `event_time + start` to `event_time + end` of any event."""
    bounds = [unix_micros("event_time") + to_micros(offset) for offset in (start, end)]
    date_range = sequence(*[utc_date(timestamp_micros(bound)) for bound in bounds])
    return collect_distinct_dates(
        events.select(explode(date_range).alias("day")), "day"
    )
