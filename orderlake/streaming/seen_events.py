"""Deduplicate redelivered web events, however late or out of order they arrive."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from orderlake.functions.dates import distinct_month_keys, utc_date
from orderlake.sources.schemas import DATE
from orderlake.storage.lakehouse import SILVER, Lakehouse


class SeenEvents:
    """Deduplication state that stores each ingested event once, by received date.

    Duplicates share `received_at`, so a micro-batch only looks up the dates it contains.
    A watermark would also bound the state, but would drop delayed files along with duplicates.
    """

    def __init__(self, lake: Lakehouse, name: str, schema: StructType):
        table_schema = StructType([*schema]).add("received_date", DATE)
        self.table = lake.table(SILVER, name, table_schema, month_of="received_date")

    def admit(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Store and return the distinct events that were not in any earlier micro-batch."""
        if not self.table.has(batch_id):
            events = batch_df.withColumn("received_date", utc_date("received_at"))
            seen_ids = self.received_on(
                collect_distinct_dates(events, "received_date")
            ).select("event_id")
            new_events = events.dropDuplicates(["event_id"]).join(
                seen_ids, "event_id", "left_anti"
            )
            self.table.append(new_events, batch_id)
        return self.table.read_batch(batch_id).drop("received_date")

    def received_on(self, dates: Sequence[date]) -> DataFrame:
        """Read the events received on `dates`, pruning other months and most other days."""
        date_literals = ", ".join(f"DATE '{day}'" for day in dates) or "NULL"
        events = self.table.read(months=distinct_month_keys(dates))
        return events.filter(f"received_date IN ({date_literals})").drop(
            "received_date"
        )


def collect_distinct_dates(df: DataFrame, date_col: str) -> list[date]:
    """Collect a column's distinct non-null dates. Low cardinality keeps the result small."""
    return [day for (day,) in df.select(date_col).dropna().distinct().collect()]
