"""Exact ranks and medians that never shuffle a whole table or large group into one partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, median, when

from orderlake.functions.conditions import all_not_null
from orderlake.functions.measures import safe_divide
from orderlake.operators.joins import lookup_join, semi_join
from orderlake.operators.keys import count_rows_per_key
from orderlake.operators.sequences import Sequences, key_total, running_total
from orderlake.storage.scratch import materialize

# A group with no more rows than this fits easily in one task's memory.
SMALL_GROUP = 100_000


def rank_by_amount(
    rows: DataFrame, amount_col: str, rank: str, share_col: str
) -> DataFrame:
    """Add each row's descending rank by a non-null amount, and its cumulative share.

    Tied rows have the same rank and share. The share is the fraction of the total from rows with
    at least this amount. `rows` is read several times, so it should be materialized.
    """
    amount_counts = rows.groupBy(amount_col).agg(count("*").alias("_tied"))
    sort_key = {"_descending": -col(amount_col)}
    tie_count = col("_tied")
    subtotal = col(amount_col) * tie_count
    cumulative = Sequences.measure(rows.withColumns(sort_key), [], "_descending").scan(
        amount_counts.withColumns(sort_key),
        _rows_so_far=running_total(tie_count),
        _amount_so_far=running_total(subtotal),
        _amount_overall=key_total(subtotal),
    )
    ranks = cumulative.select(
        amount_col,
        (col("_rows_so_far") - tie_count + 1).alias(rank),
        safe_divide("_amount_so_far", "_amount_overall").alias(share_col),
    )
    return lookup_join(rows, ranks, [amount_col])


def exact_medians(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return each column's median per non-null key, averaging the middle two for even counts.

    Spark's `median` holds all values of a group in one task's memory, so only small groups use it.
    `rows` is read several times, so it should be materialized.
    """
    rows = rows.select(*keys, *columns).filter(all_not_null(keys))
    medians = [median(name).alias(name) for name in columns]
    large_groups = materialize(
        count_rows_per_key(rows, keys).filter(col("row_count") > SMALL_GROUP), "groups"
    )
    if large_groups.isEmpty():
        return rows.groupBy(*keys).agg(*medians)
    small_group_medians = (
        lookup_join(rows, large_groups, keys, "left_anti").groupBy(*keys).agg(*medians)
    )
    return small_group_medians.unionByName(
        _medians_by_position(semi_join(rows, large_groups, keys), keys, columns)
    )


def _medians_by_position(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute medians from value counts, locating the middle with a distributed running total."""
    group_keys = [*keys, "_column"]
    values = rows.unpivot(list(keys), list(columns), "_column", "_value").dropna(
        subset="_value"
    )
    counts = materialize(count_rows_per_key(values, [*group_keys, "_value"]), "values")
    frequency = col("row_count")
    last_position = col("_last_position")
    size = col("_size")
    cumulative = Sequences.measure(counts, group_keys, "_value").scan(
        counts, _last_position=running_total(frequency), _size=key_total(frequency)
    )
    middle = cumulative.filter(
        (2 * last_position >= size) & (2 * (last_position - frequency) <= size)
    )
    return middle.groupBy(*keys).agg(
        *[
            avg(when(col("_column") == name, col("_value"))).alias(name)
            for name in columns
        ]
    )
