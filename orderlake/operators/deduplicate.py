"""Deduplication to one row per key.

These operators use aggregations rather than windows, so each task pre-aggregates before the
shuffle: a key with a billion duplicates shuffles only one row per task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, max_by, struct, xxhash64

from orderlake.functions.conditions import all_not_null
from orderlake.operators.joins import split_by_bitmap

ARRIVAL_ORDER = "record_no"


def get_latest_per_group(
    df: DataFrame, keys: Sequence[str], order_col: Column | str
) -> DataFrame:
    """Return the row with the highest `order_col` per key. Null keys form their own group.

    `order_col` must be non-null, and tied rows must be exact duplicates. Each column is aggregated
    separately, so Spark can prune unused columns from the scan and shuffle.
    """
    aggs = [
        max_by(name, order_col).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*aggs).select(*df.columns) if aggs else df.distinct()


def latest(
    records: DataFrame, keys: Sequence[str], order_col: Column | str = ARRIVAL_ORDER
) -> DataFrame:
    """Return the latest record per key, dropping records with a null in any key column."""
    return get_latest_per_group(records.filter(all_not_null(keys)), keys, order_col)


def reduce_duplicate_keys(
    df: DataFrame, keys: Sequence[str], reducer: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Reduce to one row per key, passing only potential duplicates to `reducer` to limit shuffle.

    `reducer` must leave rows with a unique key unchanged. A first pass counts key hashes so that
    rows with a unique hash can skip the shuffle; the rest are compared by their actual keys.
    `df` is read three times, so it should be materialized.
    """
    hashed = df.withColumn("_key_hash", xxhash64(*keys))
    duplicate_hashes = hashed.groupBy("_key_hash").count().filter("count > 1")
    candidates, unique = (
        part.drop("_key_hash")
        for part in split_by_bitmap(hashed, duplicate_hashes, ["_key_hash"])
    )
    return unique.unionByName(reducer(candidates))


def deduplicate(
    records: DataFrame, keys: Sequence[str], order_by: Sequence[str] = (ARRIVAL_ORDER,)
) -> DataFrame:
    """Keep the latest record per key, passing null-key records through for validation to reject.

    Records are compared by each column of `order_by` in turn, with nulls sorting lowest.
    """
    uses_arrival_order = tuple(order_by) == (ARRIVAL_ORDER,)
    order_col = ARRIVAL_ORDER if uses_arrival_order else struct(*order_by)
    keyed = records.filter(all_not_null(keys))
    deduplicated = reduce_duplicate_keys(
        keyed, keys, lambda df: latest(df, keys, order_col)
    )
    return records.filter(~all_not_null(keys)).unionByName(deduplicated)


def get_mode_per_group(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight: Column | str | None = None,
) -> DataFrame:
    """Return the most frequent non-null `value_col` per key, breaking ties by smallest value."""
    frequency = count("*") if weight is None else F.sum(weight)
    counts = (
        df.filter(isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg((-frequency).alias("_rarity"))
    )
    return counts.groupBy(*keys).agg(
        F.min(struct("_rarity", value_col))[value_col].alias(value_col)
    )
