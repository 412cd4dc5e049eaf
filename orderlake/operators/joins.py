"""Many-to-one joins that handle key skew on the many side.

Input tables are never force-broadcast; Spark decides when a side is small enough to broadcast.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    concat,
    count,
    first,
    lit,
    pmod,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from orderlake.functions.conditions import all_not_null

# Bitmap size for `prefilter_by_bitmap`: at most 1 MiB of 64-bit words, regardless of data volume.
BITMAP_BITS = 2**23
BITS_PER_KEY = 3


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hot_keys: bool = True,
) -> DataFrame:
    """Join facts to a dimension that has one row per key. Null keys match nothing.

    AQE splits a skewed partition only if both sides come directly from a shuffle, and a dimension
    that was just grouped by its key does not, because Spark reuses its partitioning.
    Null-safe equality hashes differently, so both sides are shuffled for the join and the split
    applies. With the dimension's null keys removed, it matches the same rows as plain equality.

    Set `hot_keys=False` for unskewed facts, so aggregations on the key share the join's shuffles.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    lookup = dimension.filter(all_not_null(keys)).withColumnsRenamed(aliases)
    key_pairs = [(col(key), col(alias)) for key, alias in aliases.items()]
    conditions = [
        left.eqNullSafe(right) if hot_keys else left == right
        for left, right in key_pairs
    ]
    return facts.join(lookup, conditions, how).drop(*aliases.values())


def semi_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    hot_keys: bool = True,
    repeats: bool = True,
) -> DataFrame:
    """Return the rows whose key exists in `other`. Either side may have duplicate keys.

    Set `repeats=False` if `other` has unique keys, to skip the shuffle that deduplicates them.
    """
    other_keys = other.select(*keys)
    return lookup_join(
        rows,
        other_keys.distinct() if repeats else other_keys,
        keys,
        "left_semi",
        hot_keys,
    )


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that the next join shuffles `df`, however small it is.

    Broadcasts are collected on the driver. Spark limits the size of each one but not their total,
    which matters for joins that run on every batch.
    """
    return df.hint("merge")


def prefiltered_semi_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], repeats: bool = True
) -> DataFrame:
    """Like `semi_join`, for selective joins: drops most non-matching rows before the shuffle."""
    return semi_join(
        prefilter_by_bitmap(rows, other, keys),
        disable_broadcast(other),
        keys,
        repeats=repeats,
    )


def prefilter_by_bitmap(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop most rows whose key is not in `other`, without shuffling `rows` or losing any match.

    Use this to join a large table with a batch that is itself too large to broadcast. The batch's
    keys are hashed into a fixed-size bitmap (a blocked Bloom filter), which is broadcast instead.
    Each key sets several bits of one word, which keeps a small bitmap selective. The false
    positive rate rises as the bitmap fills.
    """
    return rows.join(*_build_bitmap_filter(rows, other, keys), "left_semi")


def split_by_bitmap(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those that `prefilter_by_bitmap` keeps and those that it drops."""
    bitmap, might_contain = _build_bitmap_filter(rows, other, keys)
    return rows.join(bitmap, might_contain, "left_semi"), rows.join(
        bitmap, might_contain, "left_anti"
    )


def _build_bitmap_filter(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, Column]:
    key_hash = xxhash64(*keys)
    word_idx = pmod(key_hash, lit(BITMAP_BITS // 64))
    mask = lit(0)
    for i in range(1, BITS_PER_KEY + 1):
        bit_idx = (shiftrightunsigned(key_hash, 64 - 6 * i) % 64).cast("int")
        mask = mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("bigint"), bit_idx)
        )
    cast_keys = other.select(*keys).to(rows.select(*keys).schema.toNullable())
    bitmap = cast_keys.groupBy(word_idx.alias("_word")).agg(bit_or(mask).alias("_bits"))
    might_contain = (word_idx == col("_word")) & (
        mask.bitwiseAND(bitwise_not("_bits")) == 0
    )
    return broadcast(bitmap), might_contain


def enrich(facts: DataFrame, **dimensions: DataFrame) -> DataFrame:
    """Left join each dimension in turn, using its keyword argument name as the join key.

    Facts are never dropped or duplicated: the job fails if a dimension has duplicate keys. One
    subquery checks the keys of all dimensions, so their other columns are shuffled only for joins.
    """
    if not dimensions:
        return facts
    keys = union_by_name(
        dimension.dropna(subset=key).select(to_json(struct(key)).alias("key"))
        for key, dimension in dimensions.items()
    )
    duplicate_key = (
        keys.groupBy("key").count().filter("count > 1").agg(F.min("key")).scalar()
    )
    error_message = concat(lit("A lookup repeats the key "), duplicate_key)
    facts = facts.filter(assert_true(duplicate_key.isNull(), error_message).isNull())
    for key, dimension in dimensions.items():
        facts = lookup_join(facts, dimension, [key])
    return facts


def require_unique(
    rows: DataFrame, keys: Sequence[str], name: str = "A lookup"
) -> DataFrame:
    """Return `rows` with a uniqueness check that fails the consuming job on a duplicate key.

    The check is part of the query plan, so it needs no separate pass over the data.
    """
    aggs = [
        first(column).alias(column) for column in rows.columns if column not in keys
    ]
    counted = rows.groupBy(*keys).agg(count("*").alias("_rows"), *aggs)
    is_unique = require_condition(col("_rows") == 1, f"{name} repeats the key", keys)
    return counted.filter(is_unique).select(*rows.columns)


def require_condition(
    condition: Column, error_message: str, keys: Sequence[str]
) -> Column:
    """Return a predicate that passes every row, or raises with the key that violates `condition`."""
    key = to_json(struct(*keys), {"ignoreNullFields": "false"})
    return assert_true(condition, concat(lit(f"{error_message} "), key)).isNull()


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
