"""The product and returns marts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    row_number,
    when,
)

from orderlake.functions.measures import to_money, sum_money, null_to_zero, safe_divide
from orderlake.functions.text import null_to_unknown
from orderlake.operators.joins import semi_join
from orderlake.operators.ranking import rank_by_amount
from orderlake.silver.current import CurrentRecords
from orderlake.silver.returns import (
    ORDER_LINE_KEYS,
    aggregate_order_lines,
    extract_return_requests,
)
from orderlake.sources.schemas import ORDERS, PRODUCTS, WEB_EVENTS
from orderlake.storage.lakehouse import GOLD, Lakehouse
from orderlake.storage.scratch import materialize


def product_sales(
    products: DataFrame, items: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compute sales, revenue rank and cumulative revenue share for every product, even if unsold.

    Only items with a matching order and a non-negative price are counted.
    """
    sold_items = semi_join(
        items.filter(col("price") >= 0), orders, ["order_id"], hot_keys=False
    )
    unit_no = row_number().over(
        Window.partitionBy(*ORDER_LINE_KEYS).orderBy(*ORDER_LINE_KEYS)
    )
    sold_items = sold_items.withColumn("is_first_unit", unit_no == 1)
    totals = sold_items.groupBy("product_id").agg(
        count("*").alias("units_sold"),
        count_if("is_first_unit").alias("order_count"),
        count_distinct("seller_id").alias("seller_count"),
        F.sum("price").alias("gross_revenue"),
    )
    sales = products.join(totals, "product_id", "left").select(
        "product_id",
        *[
            null_to_zero(name).alias(name)
            for name in ("units_sold", "order_count", "seller_count")
        ],
        to_money("gross_revenue").alias("gross_revenue"),
    )
    return rank_by_amount(
        materialize(sales, "product-sales"),
        "gross_revenue",
        "revenue_rank",
        "cumulative_share",
    )


def return_rate(
    items: DataFrame, requests: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute the count, value and rate of order lines with a return request, per category."""
    requested = (
        requests.select(*ORDER_LINE_KEYS)
        .distinct()
        .withColumn("is_returned", lit(True))
    )
    per_product = (
        aggregate_order_lines(items)
        .join(requested, ORDER_LINE_KEYS, "left")
        .groupBy("product_id", "is_returned")
        .agg(count("*").alias("lines"), F.sum("item_value").alias("value"))
    )
    categories = products.select(
        "product_id", coalesce("category_english", "category").alias("category")
    )
    is_returned = col("is_returned")
    return (
        per_product.join(categories, "product_id", "left")
        .groupBy(null_to_unknown("category").alias("category"))
        .agg(
            F.sum("lines").alias("sold_lines"),
            null_to_zero(F.sum(when(is_returned, col("lines")))).alias(
                "returned_lines"
            ),
            sum_money("value").alias("sold_value"),
            sum_money(when(is_returned, col("value"))).alias("returned_value"),
        )
        .withColumn("return_rate", safe_divide("returned_lines", "sold_lines"))
    )


def gold_product_sales(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Write each product's sales and revenue rank to the gold layer.

    The cumulative share shows revenue concentration. Unsold products are included.
    """
    current = CurrentRecords(spark, data_dir)
    sales = product_sales(current.raw(PRODUCTS), current.items, current.raw(ORDERS))
    return (lake or Lakehouse.scratch(spark)).write(GOLD, "product_sales", sales)


def gold_return_rate(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Write each category's return request rate to the gold layer."""
    current = CurrentRecords(spark, data_dir)
    rates = return_rate(
        current.items,
        extract_return_requests(current.raw(WEB_EVENTS)),
        current.products,
    )
    return (lake or Lakehouse.scratch(spark)).write(GOLD, "return_rate", rates)
