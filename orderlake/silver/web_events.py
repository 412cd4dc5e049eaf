"""Silver web events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, when

from orderlake.bronze.events import read_event_records
from orderlake.functions.dates import utc_date
from orderlake.functions.json_text import (
    get_int_field,
    extract_json_object,
    parse_as_json_array,
    get_string_field,
)
from orderlake.functions.text import lower_code
from orderlake.operators.deduplicate import reduce_duplicate_keys
from orderlake.sources.schemas import WEB_EVENTS
from orderlake.storage.lakehouse import SILVER, Lakehouse


def standardize_events(events: DataFrame) -> DataFrame:
    """Normalize `event_type` and derive `event_date` from `event_time` (`received_at` if null)."""
    return events.withColumns(
        {
            "event_type": lower_code("event_type"),
            "event_date": utc_date(coalesce("event_time", "received_at")),
        }
    )


def deduplicate_events(raw_events: DataFrame) -> DataFrame:
    """Deduplicate and standardize events. Redeliveries are identical, so any copy can be kept."""
    keys = list(WEB_EVENTS.keys)
    events = reduce_duplicate_keys(
        raw_events, keys, lambda duplicates: duplicates.dropDuplicates(keys)
    )
    return standardize_events(events)


def parse_payloads(events: DataFrame) -> DataFrame:
    """Replace the JSON payload with typed columns, keeping invalid JSON in `malformed_payload`."""
    payload = col("payload")
    parsed = events.withColumn("_json", parse_as_json_array(payload)).withColumn(
        "_json", extract_json_object(payload, col("_json"))
    )
    return parsed.withColumns(
        {
            "payload_ok": isnotnull("_json"),
            "device": get_string_field("_json", "device"),
            "search_query": get_string_field("_json", "query"),
            "return_reason": get_string_field("_json", "reason"),
            "quantity": get_int_field("_json", "quantity"),
            "malformed_payload": when(isnull("_json"), payload),
        }
    ).drop("payload", "_json")


def silver_web_events(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Write deduplicated web events with their JSON payloads parsed into columns.

    Events with malformed payloads are kept, and the stored table retains the raw payload. Events
    are read from bronze if they have already been ingested.
    """
    lake = lake or Lakehouse.scratch(spark)
    events = parse_payloads(deduplicate_events(read_event_records(lake, data_dir)))
    stored = lake.write(SILVER, "web_events", events)
    return stored.select(
        "event_id",
        "event_time",
        "event_date",
        "visitor_id",
        "customer_id",
        "event_type",
        "product_id",
        "order_id",
        "payload_ok",
        "device",
        "search_query",
        "return_reason",
        "quantity",
    )
