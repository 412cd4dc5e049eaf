"""Data quality rules that can be applied to any DataFrame.

rules = [NotNull("no_id", "order_id"), Satisfies("negative_price", F.col("price") >= 0)]
valid, rejected = validate(items, rules)
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
)

from orderlake.functions.conditions import true_condition_names
from orderlake.functions.measures import safe_divide
from orderlake.operators.joins import lookup_join

FAILED_RULES = "failed_rules"
IS_VALID = "is_valid"


@dataclass(frozen=True)
class Rule(ABC):
    """Base class for a named row-level validation rule."""

    name: str

    @abstractmethod
    def mark(self, df: DataFrame, source_df: DataFrame, flag_col: str) -> DataFrame:
        """Add `flag_col`, true for failing rows. `source_df` is `df` without any flag columns."""


@dataclass(frozen=True)
class NotNull(Rule):
    """Fails where the column is null. Empty and blank strings pass."""

    column: str

    def mark(self, df: DataFrame, source_df: DataFrame, flag_col: str) -> DataFrame:
        return df.withColumn(flag_col, isnull(self.column))


@dataclass(frozen=True)
class Satisfies(Rule):
    """Fails where the condition is false. As in a SQL check constraint, null passes."""

    condition: Column

    def mark(self, df: DataFrame, source_df: DataFrame, flag_col: str) -> DataFrame:
        return df.withColumn(flag_col, ~self.condition)


@dataclass(frozen=True)
class Unique(Rule):
    """Fails on every row with a duplicate key. Keys containing a null pass."""

    columns: Sequence[str]

    def mark(self, df: DataFrame, source_df: DataFrame, flag_col: str) -> DataFrame:
        duplicates = (
            source_df.groupBy(*self.columns)
            .agg((count("*") > 1).alias(flag_col))
            .filter(flag_col)
        )
        return lookup_join(df, duplicates, self.columns)


@dataclass(frozen=True)
class ForeignKey(Rule):
    """Fails where the value has no match in the parent table. Null passes unless `required`."""

    column: str
    parent: DataFrame
    parent_column: str | None = None
    required: bool = False

    def mark(self, df: DataFrame, source_df: DataFrame, flag_col: str) -> DataFrame:
        keys = self.parent.select(
            col(self.parent_column or self.column).alias(self.column)
        )
        joined = lookup_join(
            df, keys.distinct().withColumn(flag_col, lit(False)), [self.column]
        )
        unmatched_fails = lit(True) if self.required else isnotnull(self.column)
        return joined.withColumn(flag_col, coalesce(flag_col, unmatched_fails))


class ValidationResult(NamedTuple):
    """The rows that passed every rule, and the rejected rows with their `failed_rules`."""

    valid: DataFrame
    rejected: DataFrame

    def together(self) -> DataFrame:
        """Union the valid and rejected rows, using the output schema of `apply_rules`."""
        valid_df = self.valid.withColumns(
            {FAILED_RULES: true_condition_names({}), IS_VALID: lit(True)}
        )
        return valid_df.unionByName(self.rejected.withColumn(IS_VALID, lit(False)))


def build_key_rules(keys: Sequence[str]) -> list[Rule]:
    """Return a `NotNull` rule named `null_<column>` for each key column."""
    return [NotNull(f"null_{key}", key) for key in keys]


def apply_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each input row once, adding `failed_rules` (in rule order) and `is_valid`."""
    flagged_df, flags = _flag_rule_failures(df, rules)
    passes_all = reduce(
        and_, [~flag.eqNullSafe(True) for flag in flags.values()], lit(True)
    )
    result_cols = [
        true_condition_names(flags).alias(FAILED_RULES),
        passes_all.alias(IS_VALID),
    ]
    return flagged_df.select(*df.columns, *result_cols)


def validate(df: DataFrame, rules: Sequence[Rule]) -> ValidationResult:
    """Split a DataFrame into valid and rejected rows.

    To write both in a single pass, call `Lakehouse.write_validated` on the `apply_rules` output.
    """
    validated_df = apply_rules(df, rules)
    return ValidationResult(
        validated_df.filter(IS_VALID).drop(IS_VALID, FAILED_RULES),
        validated_df.filter(~col(IS_VALID)).drop(IS_VALID),
    )


def summarize_rule_failures(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per rule: `rule_name`, `checked_rows`, `failed_rows` and `failed_share`."""
    flagged_df, flags = _flag_rule_failures(df, rules)
    metrics = [
        struct(
            lit(name).alias("rule_name"),
            count("*").alias("checked_rows"),
            count_if(flag).alias("failed_rows"),
        )
        for name, flag in flags.items()
    ]
    summary_df = flagged_df.agg(array(*metrics).alias("scores")).select(
        inline("scores")
    )
    return summary_df.withColumn(
        "failed_share", safe_divide("failed_rows", "checked_rows")
    )


def _flag_rule_failures(
    df: DataFrame, rules: Sequence[Rule]
) -> tuple[DataFrame, dict[str, Column]]:
    flagged_df, flags = df, {}
    for index, rule in enumerate(rules):
        if rule.name in flags:
            raise ValueError(f"Two rules are named {rule.name!r}")
        flag_col = f"_fails_{index}"
        flagged_df = rule.mark(flagged_df, df, flag_col)
        flags[rule.name] = col(flag_col)
    return flagged_df, flags
