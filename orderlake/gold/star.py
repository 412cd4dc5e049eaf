"""The sales star schema for reporting tools: an item-grain fact table with four dimensions."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    dayofmonth,
    explode,
    isnotnull,
    lit,
    month,
    quarter,
    sequence,
    weekday,
    year,
)

from orderlake.changes.customer_history import build_address_history
from orderlake.concurrency import run_concurrently
from orderlake.functions.dates import to_month_key, utc_date
from orderlake.operators.deduplicate import get_latest_per_group
from orderlake.operators.history import as_of_join
from orderlake.operators.joins import lookup_join, require_unique, union_by_name
from orderlake.operators.keys import surrogate_key
from orderlake.operators.sequences import Sequences
from orderlake.silver.current import CurrentRecords
from orderlake.silver.orders import PURCHASED_AT
from orderlake.sources.schemas import CUSTOMER_FEED, ITEMS
from orderlake.storage.lakehouse import GOLD, Lakehouse
from orderlake.storage.scratch import materialize

# Key of the unknown member. Unmatched facts reference it so that joins do not drop them.
UNKNOWN_KEY = -1


def store_dimension(
    lake: Lakehouse, name: str, members: DataFrame, ids: Sequence[str]
) -> DataFrame:
    """Overwrite `dim_NAME` with `members` plus the unknown member, and return it.

    Surrogate keys (`NAME_key`) are stable across loads. Members missing from the source are
    soft-deleted by setting `is_retired`.
    """
    key = f"{name}_key"
    table = lake.table(GOLD, f"dim_{name}")
    incoming = require_unique(members, ids, f"dim_{name}").withColumn(
        "is_retired", lit(False)
    )
    new_key = surrogate_key(ids, len(table.commits))
    unknown = lake.spark.range(UNKNOWN_KEY, UNKNOWN_KEY + 1, numPartitions=1).toDF(key)
    if table.commits:
        existing = table.read().filter(col(key) != UNKNOWN_KEY)
        keyed = incoming.join(existing.select(*ids, key), list(ids), "left")
        retired = existing.join(incoming, list(ids), "left_anti").withColumn(
            "is_retired", lit(True)
        )
        table.replace(
            union_by_name(
                [unknown, keyed.withColumn(key, coalesce(key, new_key)), retired]
            )
        )
    else:
        table.replace(union_by_name([unknown, incoming.withColumn(key, new_key)]))
    return table.publish()


def build_date_dimension(sales: DataFrame) -> DataFrame:
    """Build a date dimension with one row per day from the earliest to the latest `sales_date`."""
    date_range = sales.agg(
        sequence(F.min("sales_date"), F.max("sales_date")).alias("days")
    )
    day = col("calendar_date")
    return date_range.select(explode("days").alias("calendar_date")).select(
        _date_key(day),
        day,
        year(day).alias("year"),
        quarter(day).alias("quarter"),
        month(day).alias("month"),
        (weekday(day) + 1).alias("iso_weekday"),
    )


def build_sales_fact(
    sales: DataFrame, products: DataFrame, sellers: DataFrame, customers: DataFrame
) -> DataFrame:
    """Build one fact row per sold item, with price and date, product, seller and customer keys."""
    versions = customers.filter("NOT is_retired")
    starts = versions.selectExpr(
        "customer_id", "valid_from AS moment", "customer_key", "1 AS rank"
    )
    ends = versions.selectExpr(
        "customer_id", "valid_to AS moment", "0 AS rank"
    ).dropna()
    states = get_latest_per_group(
        union_by_name([starts, ends]), ["customer_id", "moment"], "rank"
    ).drop("rank")
    timestamps = starts.select("customer_id", "moment").union(
        sales.select("customer_id", PURCHASED_AT)
    )
    timelines = Sequences.measure(timestamps.dropna(), ["customer_id"], "moment")
    keyed = as_of_join(sales, PURCHASED_AT, states, timelines)
    for name, dimension in (("product", products), ("seller", sellers)):
        members = dimension.filter("NOT is_retired").select(f"{name}_id", f"{name}_key")
        keyed = lookup_join(keyed, members, [f"{name}_id"])
    keys = ["product_key", "seller_key", "customer_key"]
    fact = keyed.select(
        "order_id", "order_item_id", "price", _date_key(col("sales_date")), *keys
    )
    return fact.fillna(UNKNOWN_KEY, keys)


def validate_dimension_keys(
    fact: DataFrame, dimensions: Mapping[str, DataFrame]
) -> None:
    """Raise ValueError if a foreign key in `fact` is unmatched or a dimension key is duplicated."""
    all_keys = union_by_name(
        df.selectExpr(
            f"'{name}' AS name", f"{name}_key AS key", f"{is_member} AS is_member"
        )
        for name, dimension in dimensions.items()
        for is_member, df in enumerate([fact, dimension])
    )
    counts = all_keys.groupBy("name", "key").agg(F.sum("is_member").alias("members"))
    if violation := counts.filter("members != 1").first():
        raise ValueError(
            f"dim_{violation.name} has {violation.members} members with the key {violation.key}"
        )


def gold_star_schema(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Write the sales fact table and its date, product, seller and customer dimensions.

    Each sale references the customer address valid at purchase time. Returns the fact table joined
    to selected dimension attributes, as a reporting tool would query it.
    """
    lake = lake or Lakehouse.scratch(spark)
    current = CurrentRecords(spark, data_dir)
    orders = current.orders.filter(isnotnull(PURCHASED_AT)).select(
        "order_id", "customer_id", PURCHASED_AT
    )
    items = current.items.select(*ITEMS.keys, "price", "product_id", "seller_id")
    sold_items = items.join(orders, "order_id").withColumn(
        "sales_date", utc_date(PURCHASED_AT)
    )
    history = build_address_history(current.raw(CUSTOMER_FEED))
    sales, products, sellers, customers = run_concurrently(
        spark,
        [
            partial(materialize, sold_items, "sales"),
            partial(store_dimension, lake, "product", current.products, ["product_id"]),
            partial(store_dimension, lake, "seller", current.sellers, ["seller_id"]),
            partial(
                store_dimension,
                lake,
                "customer",
                history,
                ["customer_id", "valid_from"],
            ),
        ],
    )
    fact = lake.table(GOLD, "fact_sales")
    dates, _ = run_concurrently(
        spark,
        [
            partial(lake.write, GOLD, "dim_date", build_date_dimension(sales)),
            lambda: fact.replace(build_sales_fact(sales, products, sellers, customers)),
        ],
    )
    dimensions = {
        "date": dates,
        "product": products,
        "seller": sellers,
        "customer": customers,
    }
    validate_dimension_keys(fact.read(), dimensions)

    report = fact.publish()
    for name, *extra_cols in (["product"], ["seller"], ["customer", "customer_state"]):
        attributes = dimensions[name].select(f"{name}_key", f"{name}_id", *extra_cols)
        report = lookup_join(report, attributes, [f"{name}_key"])
    return report


def _date_key(day: Column) -> Column:
    return (to_month_key(day) * 100 + dayofmonth(day)).alias("date_key")
