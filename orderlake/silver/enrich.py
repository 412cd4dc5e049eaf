"""Denormalized order items with order, customer, seller and product attributes."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderlake.operators.joins import enrich, lookup_join, require_unique
from orderlake.silver.current import CurrentRecords
from orderlake.silver.orders import PURCHASED_AT
from orderlake.storage.lakehouse import SILVER, Lakehouse


def enrich_items(
    items: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    products: DataFrame,
    columns: Collection[str] | None = None,
) -> DataFrame:
    """Left join items to orders and dimensions: one row per item, with nulls where unmatched.

    If `columns` is given, customers, sellers and products are joined only if they provide one of
    those columns.
    """
    state = col("state")
    dimensions = {
        "customer_id": customers.select(
            "customer_id", "customer_unique_id", state.alias("customer_state")
        ),
        "seller_id": sellers.select("seller_id", state.alias("seller_state")),
        "product_id": products.select("product_id", "category", "category_english"),
    }
    state_columns = {"customer_state", "seller_state"}
    if columns is not None:
        required = {
            *columns,
            *(state_columns if "same_state" in columns else ()),
        } - dimensions.keys()
        dimensions = {
            key: df for key, df in dimensions.items() if required & {*df.columns}
        }

    # An order has few items, so this join can reuse the partitioning from order deduplication.
    order_details = require_unique(
        orders.select("order_id", "customer_id", PURCHASED_AT), ["order_id"]
    )
    item_columns = [
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "price",
        "freight_value",
    ]
    enriched = items.select(*item_columns).join(order_details, "order_id", "left")
    if "customer_id" in dimensions:
        accounts = require_unique(dimensions.pop("customer_id"), ["customer_id"])
        enriched = lookup_join(enriched, accounts, ["customer_id"])
    enriched = enrich(enriched, **dimensions)
    if not state_columns <= {*enriched.columns}:
        return enriched
    return enriched.withColumn(
        "same_state", col("customer_state") == col("seller_state")
    )


def silver_enrich_items(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Store the items with their order, customer, seller and category beside them.

    Most sales questions can then be answered from this one table.
    """
    current = CurrentRecords(spark, data_dir)
    enriched = enrich_items(
        current.items,
        current.orders,
        current.customers,
        current.sellers,
        current.products,
    )
    return (lake or Lakehouse.scratch(spark)).write(SILVER, "enriched_items", enriched)
