"""Product recommendations based on each customer's category affinity.

A customer's next purchase is modelled as a mixture of the categories they have bought from,
weighted by frequency, and the whole catalogue. Within each, products are weighted by popularity.

Candidate generation avoids a cross join of customers and products. Within a category or the whole
catalogue, a customer's top k unpurchased products are among the first k + n ranks, where n is the
number they have already bought from it. Scoring only those ranks gives the model's exact top k.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    desc,
    explode,
    isnotnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from orderlake.functions.measures import null_to_zero
from orderlake.functions.text import null_to_unknown
from orderlake.operators.joins import lookup_join, union_by_name
from orderlake.operators.sequences import Sequences, key_total, running_total
from orderlake.session import get_shuffle_partitions
from orderlake.silver.current import CurrentRecords
from orderlake.silver.orders import PURCHASED_AT
from orderlake.storage.scratch import materialize

DEFAULT_CUTOFF = datetime(2024, 3, 1, tzinfo=UTC)

# Mixture weight of the customer's own categories, as opposed to the whole catalogue.
LOYALTY_WEIGHT = 0.5

# Sentinel category for the whole catalogue. Real category names are never empty.
ALL_CATEGORIES = ""

# Candidate ranks are split into buckets of this size to limit skew from buyers such as resellers.
RANKS_PER_BUCKET = 1024


def get_past_purchases(
    orders: DataFrame, items: DataFrame, products: DataFrame, cut: datetime
) -> DataFrame:
    """Return the distinct catalogue products each customer bought before `cut`, with categories."""
    past_orders = orders.filter(
        isnotnull("customer_id") & (col(PURCHASED_AT) < lit(cut))
    )
    past_items = lookup_join(
        items, past_orders.select("order_id", "customer_id"), ["order_id"], "inner"
    )
    categories = products.select(
        "product_id", null_to_unknown("category").alias("category")
    )
    pairs = past_items.select("customer_id", "product_id").distinct()
    return lookup_join(pairs, categories, ["product_id"], "inner")


def recommend(
    purchases: DataFrame, count: int = 10, loyalty: float = LOYALTY_WEIGHT
) -> DataFrame:
    """Return each customer's top `count` products bought only by others, ranked by `place`."""
    purchases = materialize(purchases, "purchases")
    by_category = purchases.withColumn(
        "shelf", explode(array("category", lit(ALL_CATEGORIES)))
    )
    candidates = lookup_join(
        _generate_candidate_ranks(by_category, count),
        _rank_products_by_category(by_category),
        ["shelf", "rank"],
        "inner",
    )

    affinity = when(col("shelf") != ALL_CATEGORIES, col("taste") / col("shelf_buyers"))
    score_per_buyer = loyalty * null_to_zero(affinity) + (1 - loyalty) / max(
        purchases.count(), 1
    )
    scored = candidates.withColumn("chance", col("buyers") * score_per_buyer)
    unpurchased = (
        union_by_name([scored, purchases])
        .groupBy("customer_id", "product_id")
        .agg(
            F.max("chance").alias("chance"),
            F.max("obscurity").alias("obscurity"),
            bool_and(isnotnull("chance")).alias("is_new"),
        )
        .filter("is_new")
    )
    # Spark applies the per-customer top-k limit before the shuffle for this window.
    rank_window = Window.partitionBy("customer_id").orderBy(
        desc("chance"), "obscurity", "product_id"
    )
    ranked = unpurchased.withColumn("place", row_number().over(rank_window))
    return ranked.filter(col("place") <= count).select(
        "customer_id", "place", "product_id"
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, cut: datetime = DEFAULT_CUTOFF, count: int = 10
) -> DataFrame:
    """Recommend the unpurchased products that each customer is most likely to buy next.

    Only purchases before `cut` are used for training, so later ones can serve as a holdout set.
    """
    current = CurrentRecords(spark, data_dir)
    return recommend(
        get_past_purchases(current.orders, current.items, current.products, cut), count
    )


def _rank_products_by_category(purchases: DataFrame) -> DataFrame:
    """Rank products by number of buyers within each category (`shelf`)."""
    # Break popularity ties with a hash so that the long tail can be ranked across many tasks.
    tie_break = pmod(xxhash64("product_id"), lit(2**20)) / 2**20
    popularity = materialize(
        purchases.groupBy("shelf", "product_id").agg(
            F.count("*").alias("buyers"), (tie_break - F.count("*")).alias("obscurity")
        ),
        "popularity",
    )
    return Sequences.measure(popularity, ["shelf"], "obscurity", "product_id").scan(
        popularity, rank=running_total(lit(1)), shelf_buyers=key_total(col("buyers"))
    )


def _generate_candidate_ranks(purchases: DataFrame, count: int) -> DataFrame:
    """Generate candidate ranks per customer and purchased category, with the affinity (`taste`)."""
    # Each window partition holds only one row per category.
    total_owned = F.max("owned").over(Window.partitionBy("customer_id"))
    max_rank = col("owned") + count
    first_rank = col("first")
    return (
        purchases.groupBy("customer_id", "shelf")
        .agg(F.count("*").alias("owned"))
        .withColumn("taste", col("owned") / total_owned)
        .withColumn("first", explode(sequence(lit(1), max_rank, lit(RANKS_PER_BUCKET))))
        .repartition(
            get_shuffle_partitions(purchases.sparkSession), "customer_id", first_rank
        )
        .withColumn(
            "rank",
            explode(
                sequence(first_rank, least(max_rank, first_rank + RANKS_PER_BUCKET - 1))
            ),
        )
    )
