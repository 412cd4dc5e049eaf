"""SCD Type 2 history: building versions from a change log, and point-in-time joins."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

from orderlake.functions.conditions import all_not_null
from orderlake.operators.deduplicate import get_latest_per_group
from orderlake.operators.joins import lookup_join, union_by_name
from orderlake.operators.sequences import Sequences, next_value, previous, running_total


def build_scd2_history(
    changes: DataFrame,
    sequences: Sequences,
    tracked_cols: Sequence[str],
    seq_col: str,
    is_delete: Column,
) -> DataFrame:
    """Return one row per version of each key, valid over [`valid_from`, `valid_to`).

    `sequences` specifies the keys and the effective-time column. Changes with the same timestamp
    are deduplicated by highest `seq_col`. A change that modifies no tracked column creates no
    version, and a delete closes the current version without opening another.
    """
    keys, (time_col,) = sequences.keys, sequences.order_by
    state = struct(when(~is_delete, struct(*tracked_cols)).alias("values")).alias(
        "_state"
    )
    deduplicated = get_latest_per_group(
        changes.select(*keys, time_col, seq_col, state), [*keys, time_col], seq_col
    )
    state_changes = sequences.scan(
        deduplicated, _before=previous(col("_state"))
    ).filter(~col("_state").eqNullSafe(col("_before")))
    opens_version = isnotnull("_state.values")
    versions = sequences.scan(
        state_changes,
        _versions=running_total(opens_version.cast("int")),
        valid_to=next_value(col(time_col)),
    )
    return versions.filter(opens_version).select(
        *keys,
        col("_versions").cast("int").alias("version_no"),
        "_state.values.*",
        col(time_col).alias("valid_from"),
        "valid_to",
        isnull("valid_to").alias("is_current"),
    )


def as_of_join(
    facts: DataFrame, fact_time_col: str, states: DataFrame, sequences: Sequences
) -> DataFrame:
    """Left join each fact to its key's latest state at or before `fact_time_col`.

    `states` must be unique on the key and time columns of `sequences`. A range join would pair
    every fact with every state of the same key. Instead, the distinct fact timestamps are unioned
    with the states, sorted, and forward-filled from the preceding state.
    """
    keys, (time_col,) = list(sequences.keys), sequences.order_by
    value_cols = [name for name in states.columns if name not in (*keys, time_col)]
    probes = facts.select(
        *keys, col(fact_time_col).alias(time_col), lit(True).alias("_asks")
    )
    state_rows = states.select(
        *keys, time_col, lit(False).alias("_asks"), struct(*value_cols).alias("_row")
    )
    combined = union_by_name(
        [state_rows, probes.filter(all_not_null([*keys, time_col])).distinct()]
    )
    filled = replace(sequences, order_by=(time_col, "_asks")).scan(
        combined, _found=previous(col("_row"))
    )
    as_of_states = filled.filter("_asks").select(
        *keys, col(time_col).alias(fact_time_col), "_found.*"
    )
    return lookup_join(facts, as_of_states, [*keys, fact_time_col])
