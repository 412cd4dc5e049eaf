"""Profiling of null, duplicate and orphaned keys.

Keys are compared exactly, and null is treated as a regular value. Each count first aggregates the
table to one row per key, so no join or task ever processes all rows of a hot key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
)

from orderlake.functions.conditions import all_not_null
from orderlake.functions.measures import null_to_zero, total

# Each load allocates surrogate keys from its own range, interleaved across independent hash buckets.
KEYS_PER_LOAD = 10**12
KEY_BUCKETS = 100_003


def surrogate_key(id_cols: Sequence[str], load_no: int) -> Column:
    """Generate a positive key, unique across rows and loads, without a single-partition window."""
    bucket = pmod(xxhash64(*id_cols), lit(KEY_BUCKETS))
    row_num = (
        row_number().over(Window.partitionBy(bucket).orderBy(*id_cols)).cast("bigint")
    )
    return row_num * KEY_BUCKETS + bucket + load_no * KEYS_PER_LOAD


def count_rows_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each distinct key with its `row_count`."""
    return df.groupBy(*keys).agg(count("*").alias("row_count"))


def count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a single row with a `null_<column>` count for each of `columns`."""
    return df.agg(*[count_if(isnull(name)).alias(f"null_{name}") for name in columns])


def profile_primary_key(
    df: DataFrame, keys: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Count primary key violations for `keys`, overall or within each `group_by` group.

    `duplicate_rows` excludes the first occurrence: a key seen three times adds 2.
    """
    row_count = col("row_count")
    return (
        count_rows_per_key(df, [*group_by, *keys])
        .groupBy(*group_by)
        .agg(
            total(row_count).alias("row_count"),
            total(when(~all_not_null(keys), row_count)).alias("null_key_rows"),
            count("*").alias("distinct_keys"),
            total(row_count - 1).alias("duplicate_rows"),
            null_to_zero(F.max(row_count)).alias("max_rows_per_key"),
        )
    )


def profile_foreign_key(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return a single row with counts of orphaned child keys and unreferenced parent keys.

    Null in the child counts as one orphan key, even if the parent also has a null key.
    """
    combined = child.select(key, lit(True).alias("in_child")).unionByName(
        parent.filter(isnotnull(key)).select(key, lit(False).alias("in_child"))
    )
    per_key = combined.groupBy(key).agg(
        count_if("in_child").alias("uses"), bool_and("in_child").alias("is_orphan")
    )
    child_count = col("uses")
    return per_key.agg(
        total(child_count).alias("child_rows"),
        total(when(isnull(key), child_count)).alias("null_rows"),
        total(when(col("is_orphan") & isnotnull(key), child_count)).alias(
            "orphan_rows"
        ),
        count_if("is_orphan").alias("orphan_keys"),
        count_if(child_count == 0).alias("unused_parent_keys"),
    )
