"""The seller scorecard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from orderlake.functions.measures import to_money, null_to_zero, safe_divide
from orderlake.operators.joins import lookup_join
from orderlake.silver.current import CurrentRecords
from orderlake.silver.orders import SHIPPED_AT
from orderlake.silver.reviews import has_valid_score
from orderlake.storage.lakehouse import GOLD, Lakehouse


def seller_scorecard(
    sellers: DataFrame, items: DataFrame, orders: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute sales, late shipment and review metrics for every seller, even those without sales.

    A review counts once per seller in its order, regardless of that seller's item count.
    """
    scores = (
        reviews.filter(has_valid_score())
        .groupBy("order_id")
        .agg(F.sum("review_score").alias("points"), count("*").alias("reviews"))
    )
    order_facts = orders.select("order_id", SHIPPED_AT).join(scores, "order_id", "left")
    is_late = col(SHIPPED_AT) > col("shipping_limit_date")
    per_order = (
        lookup_join(items, order_facts, ["order_id"], "inner", hot_keys=False)
        .groupBy("seller_id", "order_id", "points", "reviews")
        .agg(
            count("*").alias("item_count"),
            F.sum("price").alias("gross_revenue"),
            count(is_late).alias("shipped_items"),
            count_if(is_late).alias("late_items"),
        )
    )
    sums = [
        F.sum(name).alias(name)
        for name in per_order.drop("seller_id", "order_id").columns
    ]
    per_seller = per_order.groupBy("seller_id").agg(
        count("*").alias("order_count"), *sums
    )
    return sellers.join(per_seller, "seller_id", "left").select(
        "seller_id",
        null_to_zero("item_count").alias("item_count"),
        null_to_zero("order_count").alias("order_count"),
        to_money("gross_revenue").alias("gross_revenue"),
        null_to_zero("shipped_items").alias("shipped_items"),
        null_to_zero("late_items").alias("late_items"),
        safe_divide("late_items", "shipped_items").alias("late_share"),
        safe_divide("points", "reviews").alias("avg_review_score"),
    )


def gold_seller_scorecard(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Write each seller's sales, late shipment rate and average review score to the gold layer."""
    current = CurrentRecords(spark, data_dir)
    scorecard = seller_scorecard(
        current.sellers, current.items, current.orders, current.reviews
    )
    return (lake or Lakehouse.scratch(spark)).write(GOLD, "seller_scorecard", scorecard)
