"""The daily sales mart, with full rebuild and incremental refresh."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, isnotnull, lit, when
from pyspark.sql.types import DecimalType

from orderlake.functions.dates import utc_date
from orderlake.functions.measures import sum_money
from orderlake.operators.deduplicate import latest
from orderlake.operators.joins import union_by_name, prefilter_by_bitmap
from orderlake.silver.current import CurrentRecords
from orderlake.silver.orders import PURCHASED_AT
from orderlake.sources.raw import list_batch_numbers
from orderlake.sources.schemas import BIGINT, DATE, ITEMS, ORDERS, columns
from orderlake.storage.lakehouse import GOLD, Lakehouse
from orderlake.storage.tables import Batch, KeyedTable

SALES_DAILY = "sales_daily"
SALES_KEYS = ["sales_date"]
MEASURES = ("order_count", "item_count", "gross_revenue")
SALES_SCHEMA = columns(
    sales_date=DATE,
    order_count=BIGINT,
    item_count=BIGINT,
    gross_revenue=DecimalType(18, 2),
)


def open_sales_daily(lake: Lakehouse) -> KeyedTable:
    """Open the daily sales table with the keys and schema shared by all of its writers."""
    return lake.keyed_table(GOLD, SALES_DAILY, SALES_KEYS, schema=SALES_SCHEMA)


def compute_order_sales(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return orders that have a purchase time and items, adding `sales_date` and item totals.

    Items are pre-aggregated by order, so the join is one-to-one.
    """
    totals = items.groupBy("order_id").agg(
        count("*").alias("item_count"), sum_money("price").alias("gross_revenue")
    )
    dated_orders = orders.filter(isnotnull(PURCHASED_AT)).withColumn(
        "sales_date", utc_date(PURCHASED_AT)
    )
    return dated_orders.join(totals, "order_id")


def sales_daily(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Aggregate orders with items, item count and revenue (excluding freight) by purchase date."""
    return (
        compute_order_sales(orders, items)
        .groupBy("sales_date")
        .agg(
            count("*").alias("order_count"),
            F.sum("item_count").alias("item_count"),
            sum_money("gross_revenue").alias("gross_revenue"),
        )
    )


def aggregate_signed_sales(items: DataFrame, sign_col: str | None = None) -> DataFrame:
    """Aggregate items into the mart's measures by `sales_date`, weighted by `sign_col` if given."""
    weight = col(sign_col) if sign_col else lit(1)
    per_order = items.groupBy(
        "sales_date", "order_id", weight.alias("order_count")
    ).agg(
        F.sum(weight).alias("item_count"),
        F.sum(weight * col("price")).alias("gross_revenue"),
    )
    return per_order.groupBy("sales_date").agg(*_sum_measures())


def apply_sales_deltas(mart: KeyedTable, deltas: DataFrame, batch: Batch) -> None:
    """Merge signed deltas into the daily totals, deleting dates whose item count drops to zero."""
    combined = union_by_name([deltas.withColumn("is_touched", lit(True)), mart.read()])
    updated = combined.groupBy("sales_date").agg(
        *_sum_measures(), F.max("is_touched").alias("is_touched")
    )
    mart.merge(updated.filter("is_touched"), batch, delete_where=col("item_count") == 0)


def refresh_sales_daily(mart: KeyedTable, orders: DataFrame, items: DataFrame) -> None:
    """Incrementally refresh the mart up to the latest batch of order and item records.

    For each changed order, the old contribution is subtracted and the new one added. The history is
    scanned once regardless of the number of new batches, and the shuffle is mostly limited to
    changed orders. A mart not produced by an earlier refresh is first rebuilt from all batches
    except the latest.
    """
    latest_batch = max(list_batch_numbers(orders, items), default=0)
    if not mart.last_batch():
        is_earlier = col("batch_no") < latest_batch
        history = sales_daily(
            latest(orders.filter(is_earlier), ORDERS.keys),
            latest(items.filter(is_earlier), ITEMS.keys),
        )
        mart.replace(history, f"{len(mart.commits)}-{latest_batch - 1}")
    last_applied_batch = int(mart.last_batch().partition("-")[2])
    if last_applied_batch >= latest_batch:
        return

    is_new = col("batch_no") > last_applied_batch
    changed_ids = union_by_name(
        df.filter(is_new).select("order_id") for df in (orders, items)
    )
    signs = explode(when(is_new, lit([1])).otherwise(lit([-1, 1])))

    def get_signed_versions(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
        # Prefilter false positives are harmless: an unchanged order's -1 and +1 rows cancel out.
        signed = prefilter_by_bitmap(df, changed_ids, ["order_id"]).withColumn(
            "sign", signs
        )
        return latest(signed, [*keys, "sign"])

    signed_orders = get_signed_versions(orders, ORDERS.keys).withColumn(
        "sales_date", utc_date(PURCHASED_AT)
    )
    signed_items = get_signed_versions(items, ITEMS.keys).join(
        signed_orders, ["order_id", "sign"]
    )
    deltas = aggregate_signed_sales(
        signed_items.filter("sales_date IS NOT NULL"), "sign"
    )
    apply_sales_deltas(mart, deltas, f"{len(mart.commits)}-{latest_batch}")


def gold_sales_daily(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Overwrite the gold table of daily order counts, item counts and revenue."""
    current = CurrentRecords(spark, data_dir)
    lake = lake or Lakehouse.scratch(spark)
    return lake.write(
        GOLD, SALES_DAILY, sales_daily(current.orders, current.items), SALES_KEYS
    )


def _sum_measures() -> list[Column]:
    counts = [F.sum(name).alias(name) for name in ("order_count", "item_count")]
    return [*counts, sum_money("gross_revenue").alias("gross_revenue")]
