"""Change data capture by comparing two snapshots of a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, first, greatest, struct, when

from orderlake.functions.conditions import all_not_null, true_condition_names
from orderlake.operators.joins import require_condition, union_by_name

INSERT, UPDATE, DELETE = "I", "U", "D"


def diff_snapshots(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute the inserts, updates and deletes from `old_df` to `new_df` in a single shuffle.

    Each row has the key, `op`, the new values (the old values for a delete) and, for an update,
    the `changed_columns`. Comparisons are exact and null-safe. The job fails if either snapshot
    has a null or duplicate key.
    """
    value_cols = [name for name in new_df.columns if name not in keys]
    row = struct(*value_cols)
    combined_df = union_by_name(
        [
            old_df.select(*keys, row.alias("_old")),
            new_df.select(*keys, row.alias("_new")),
        ]
    )
    paired_df = combined_df.groupBy(*keys).agg(
        first("_old", ignorenulls=True).alias("_old"),
        first("_new", ignorenulls=True).alias("_new"),
        greatest(count("_old"), count("_new")).alias("_rows"),
    )
    before, after = col("_old"), col("_new")
    has_valid_key = require_condition(
        all_not_null(keys) & (col("_rows") == 1),
        "A snapshot has the null or repeated key",
        keys,
    )
    op = when(before.isNull(), INSERT).when(after.isNull(), DELETE).otherwise(UPDATE)
    change_flags = {
        name: (op == UPDATE) & ~before[name].eqNullSafe(after[name])
        for name in value_cols
    }
    return paired_df.filter(when(has_valid_key, ~before.eqNullSafe(after))).select(
        *keys,
        op.alias("op"),
        *[coalesce(after, before)[name].alias(name) for name in value_cols],
        true_condition_names(change_flags).alias("changed_columns"),
    )
