"""Silver returns: return requests from the event log, matched to orders and deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, isnull, lit, when

from orderlake.bronze.events import RETURNS, read_event_records
from orderlake.functions.dates import days_between
from orderlake.functions.measures import to_money, sum_money, null_to_zero
from orderlake.functions.text import lower_code
from orderlake.operators.deduplicate import latest
from orderlake.operators.joins import lookup_join, prefilter_by_bitmap
from orderlake.operators.rules import build_key_rules, validate
from orderlake.silver.current import CurrentRecords
from orderlake.silver.items import standardize_items
from orderlake.silver.orders import DELIVERED_AT, standardize_orders
from orderlake.sources.schemas import ITEMS, ORDERS, WEB_EVENTS
from orderlake.storage.lakehouse import SILVER, Lakehouse, quarantine_name

ORDER_LINE_KEYS = ["order_id", "product_id"]


def extract_return_requests(events: DataFrame) -> DataFrame:
    """Filter web events to return requests and deduplicate them by event key."""
    requests = events.filter(lower_code("event_type") == "return_request")
    return requests.dropDuplicates(list(WEB_EVENTS.keys))


def aggregate_order_lines(items: DataFrame) -> DataFrame:
    """Aggregate units and item value by order and product, the grain of a return."""
    return (
        items.filter(isnotnull("product_id"))
        .groupBy(*ORDER_LINE_KEYS)
        .agg(count("*").alias("units_bought"), sum_money("price").alias("item_value"))
    )


def match_returns(
    requests: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Join requests to purchases, returning one row per order and product with its `outcome`."""
    request_summary = requests.groupBy(*ORDER_LINE_KEYS).agg(
        count("*").alias("request_count"), F.min("event_time").alias("requested_at")
    )
    deliveries = orders.select("order_id", DELIVERED_AT, lit(True).alias("has_order"))
    joined = lookup_join(
        request_summary.join(aggregate_order_lines(items), ORDER_LINE_KEYS, "left"),
        deliveries,
        ["order_id"],
    )
    outcome = (
        when(isnull("has_order"), "unknown_order")
        .when(isnull("units_bought"), "not_in_order")
        .when(isnull(DELIVERED_AT), "not_delivered")
        .otherwise("matched")
    )
    return joined.select(
        *request_summary.columns,
        null_to_zero("units_bought").alias("units_bought"),
        to_money("item_value").alias("item_value"),
        days_between(DELIVERED_AT, "requested_at").alias("days_after_delivery"),
        outcome.alias("outcome"),
    )


def silver_returns(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Write the silver returns table with the match outcome for each requested order and product.

    Requests with a missing order or product ID are quarantined. Requests are read from bronze if
    they have already been ingested.
    """
    lake = lake or Lakehouse.scratch(spark)
    current_records = CurrentRecords(spark, data_dir)
    requests = read_event_records(lake, data_dir, RETURNS)
    valid_requests, invalid_requests = validate(
        extract_return_requests(requests), build_key_rules(ORDER_LINE_KEYS)
    )
    orders, items = (
        latest(
            prefilter_by_bitmap(
                current_records.raw(source), valid_requests, ORDERS.keys
            ),
            source.keys,
        )
        for source in (ORDERS, ITEMS)
    )
    returns = match_returns(
        valid_requests, standardize_orders(orders), standardize_items(items)
    )
    tables = {"returns": returns, quarantine_name("returns"): invalid_requests}
    return lake.write_all(SILVER, tables)["returns"]
