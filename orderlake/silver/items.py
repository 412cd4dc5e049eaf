"""Silver order items."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from orderlake.functions.conditions import all_not_null
from orderlake.functions.measures import MONEY
from orderlake.operators.deduplicate import deduplicate
from orderlake.operators.rules import (
    ForeignKey,
    Rule,
    Satisfies,
    apply_rules,
    build_key_rules,
)
from orderlake.sources.raw import read_raw
from orderlake.sources.schemas import ITEMS, ORDERS, PRODUCTS, SELLERS
from orderlake.storage.lakehouse import Lakehouse


def standardize_items(items: DataFrame) -> DataFrame:
    """Cast `price` and `freight_value` to the money type used by the marts."""
    return items.withColumns(
        {name: col(name).cast(MONEY) for name in ("price", "freight_value")}
    )


def price_rule() -> Rule:
    """Return the rule that requires a non-null, non-negative price."""
    return Satisfies("bad_price", isnotnull("price") & (col("price") >= 0))


def check_items(
    records: DataFrame, orders: DataFrame, products: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Validate the order, product, seller and amounts of each item's latest record."""
    rules = [
        *build_key_rules(ITEMS.keys),
        ForeignKey("unknown_order", "order_id", orders),
        ForeignKey("unknown_product", "product_id", products, required=True),
        ForeignKey("unknown_seller", "seller_id", sellers, required=True),
        price_rule(),
        Satisfies("bad_freight", col("freight_value") >= 0),
    ]
    return apply_rules(standardize_items(deduplicate(records, ITEMS.keys)), rules)


def silver_order_items(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Write each item's latest record to silver or quarantine; return valid and rejected rows.

    Records with a null key column are also quarantined, but are not returned.
    """
    lake = lake or Lakehouse.scratch(spark)
    tables = [
        read_raw(spark, data_dir, source)
        for source in (ITEMS, ORDERS, PRODUCTS, SELLERS)
    ]
    all_items = lake.write_validated("order_items", check_items(*tables)).together()
    return all_items.filter(all_not_null(ITEMS.keys)).drop("record_no", "batch_no")
