"""Exact counts of frequent item pairs, without a full self-join of every basket.

A basket of n items has about n^2/2 pairs, so one wholesale order could dominate the job.
Prefix filtering avoids that. If a pair shares at least s baskets, the smallest of them is not
among the s - 1 largest baskets of either item. So each item's s - 1 largest baskets are deferred,
candidate pairs come from the rest, and only those candidates are looked up in the deferred baskets.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from orderlake.functions.conditions import all_not_null
from orderlake.operators.joins import lookup_join
from orderlake.session import get_shuffle_partitions
from orderlake.storage.scratch import materialize

# Baskets that are still large are split into tiles to spread their self-join across tasks.
ITEMS_PER_TILE = 256


def materialize_basket_entries(
    rows: DataFrame, basket_col: str, item_col: str
) -> DataFrame:
    """Materialize the distinct, non-null (`basket`, `item`) pairs for reuse in later steps."""
    entries = rows.select(col(basket_col).alias("basket"), col(item_col).alias("item"))
    return materialize(
        entries.filter(all_not_null(entries.columns)).distinct(), "baskets"
    )


def find_frequent_pairs(entries: DataFrame, min_baskets: int) -> DataFrame:
    """Return pairs `item_a` < `item_b` whose shared `baskets` count is at least `min_baskets`."""
    if min_baskets < 1:
        raise ValueError(f"min_baskets must be at least 1, not {min_baskets}")
    if min_baskets == 1:
        return _count_pairs(entries).select("item_a", "item_b", "baskets")

    # Baskets are ordered by `rank`: their size, then their id.
    sizes = entries.groupBy("basket").agg(count("*").alias("size")).filter("size > 1")
    ranked = lookup_join(entries, sizes, ["basket"], "inner").withColumn(
        "rank", struct("size", "basket")
    )
    # Spark applies the per-item top-k limit before shuffling for this window.
    row_num = row_number().over(Window.partitionBy("item").orderBy(desc("rank")))
    deferred = materialize(
        ranked.withColumn("from_top", row_num)
        .filter(col("from_top") < min_baskets)
        .groupBy("item")
        .agg(sort_array(collect_list("rank")).alias("aside")),
        "largest-baskets",
    )
    prefixes = lookup_join(ranked, deferred, ["item"]).filter(
        col("rank") < col("aside")[0]
    )
    candidates = _count_pairs(
        materialize(prefixes.select("basket", "item"), "basket-prefixes")
    )
    for side in "ab":
        side_deferred = deferred.toDF(f"item_{side}", f"aside_{side}")
        candidates = lookup_join(candidates, side_deferred, [f"item_{side}"])
    return _add_deferred_basket_counts(candidates, entries).filter(
        col("baskets") >= min_baskets
    )


def _count_pairs(entries: DataFrame) -> DataFrame:
    """Count the baskets shared by each item pair, using a tiled self-join."""
    tile_counts = entries.groupBy("basket").agg(
        ceil(count("*") / ITEMS_PER_TILE).alias("tiles")
    )
    tiled = lookup_join(entries, tile_counts, ["basket"]).select(
        "basket",
        "item",
        pmod(xxhash64("item"), col("tiles")).alias("own_tile"),
        explode(sequence(lit(0), col("tiles") - 1)).alias("other_tile"),
    )
    join_keys = ["basket", "tile_a", "tile_b"]
    # Pin the partition count: the join's input is far smaller than its output, so AQE would coalesce it.
    n_partitions = get_shuffle_partitions(entries.sparkSession)
    left = tiled.toDF("basket", "item_a", "tile_a", "tile_b").repartition(
        n_partitions, *join_keys
    )
    right = tiled.toDF("basket", "item_b", "tile_b", "tile_a").repartition(
        n_partitions, *join_keys
    )
    pairs = left.join(right, join_keys).filter("item_a < item_b")
    return pairs.groupBy("item_a", "item_b").agg(count("*").alias("baskets"))


def _add_deferred_basket_counts(candidates: DataFrame, entries: DataFrame) -> DataFrame:
    """Add co-occurrences in deferred baskets to each candidate pair's count.

    All uncounted shared baskets are in the deferred list that starts at the lower rank.
    """
    a_has_lower_cutoff = col("aside_a")[0] <= col("aside_b")[0]
    uncounted = when(a_has_lower_cutoff, col("aside_a")).otherwise(col("aside_b"))
    probes = candidates.select(
        "item_a",
        "item_b",
        "baskets",
        when(a_has_lower_cutoff, col("item_b")).otherwise(col("item_a")).alias("item"),
        explode(uncounted["basket"]).alias("basket"),
    )
    return (
        lookup_join(
            probes, entries.withColumn("is_there", lit(True)), ["basket", "item"]
        )
        .groupBy("item_a", "item_b")
        .agg((F.max("baskets") + count("is_there")).alias("baskets"))
    )
