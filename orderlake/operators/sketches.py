"""Fixed-size, mergeable sketches for approximate distinct counts and frequent values.

A large scan has hundreds of thousands of tasks, each producing its own sketch. Sketches are merged
in two stages, first within buckets and then across them, so that no single task receives them all.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    lit,
    spark_partition_id,
    xxhash64,
)

MERGE_BUCKETS = 512

# Counters per potentially frequent value; keeps the error near 10% of the share threshold.
_COUNTERS_PER_VALUE = 32
_MAX_COUNTERS = 1_000_000
MIN_SHARE = _COUNTERS_PER_VALUE / _MAX_COUNTERS


def build_hll_sketches(
    df: DataFrame,
    group_by: Sequence[str],
    sketch_cols: Mapping[str, str],
    standard_error: float,
) -> DataFrame:
    """Compute `row_count` and HyperLogLog sketches for each group.

    `sketch_cols` maps output names to input columns. Null and the empty string count as values.
    """
    register_bits = math.ceil(2 * math.log2(1.04 / standard_error))
    sketches = [
        hll_sketch_agg(xxhash64(column, isnull(column)), register_bits).alias(name)
        for name, column in sketch_cols.items()
    ]
    merge_aggs = [hll_union_agg(name).alias(name) for name in sketch_cols]
    partial_df = (
        _with_merge_bucket(df)
        .groupBy(*group_by, "_lane")
        .agg(count("*").alias("row_count"), *sketches)
    )
    return partial_df.groupBy(*group_by).agg(
        F.sum("row_count").alias("row_count"), *merge_aggs
    )


def estimate_distinct_count(sketch: Column | str) -> Column:
    """Return an aggregate expression that merges sketches and estimates the distinct count."""
    return hll_sketch_estimate(hll_union_agg(sketch))


def find_frequent_values(df: DataFrame, column: str, share: float) -> DataFrame:
    """Find, in one pass, each `key_value` with at least `share` of the non-null `total_rows`.

    The error in `estimated_rows` is at most about 10% of that threshold, so values slightly below
    the threshold may be included, but never values below half of it.
    """
    if not MIN_SHARE <= share <= 1:
        raise ValueError(f"share must be from {MIN_SHARE} to 1, not {share}")
    num_counters = lit(math.floor(_COUNTERS_PER_VALUE / share))
    partial_df = (
        _with_merge_bucket(df.filter(isnotnull(column)))
        .groupBy("_lane")
        .agg(
            call_function("approx_top_k_accumulate", column, num_counters).alias(
                "sketch"
            ),
            count("*").alias("total_rows"),
        )
    )
    merged_df = partial_df.groupBy(lit(column).alias("column_name")).agg(
        call_function("approx_top_k_combine", "sketch", num_counters).alias("sketch"),
        F.sum("total_rows").alias("total_rows"),
    )
    top_k = call_function("approx_top_k_estimate", "sketch", lit(math.ceil(2 / share)))
    exploded_top_k = inline(top_k).alias("key_value", "estimated_rows")
    estimates_df = merged_df.select("column_name", exploded_top_k, "total_rows")
    return estimates_df.filter(
        col("estimated_rows") >= col("total_rows") * (0.75 * share)
    )


def _with_merge_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn("_lane", spark_partition_id() % MERGE_BUCKETS)
