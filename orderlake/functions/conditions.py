"""Multi-column conditions."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import array, array_remove, isnotnull, lit, when


def all_not_null(columns: Iterable[str]) -> Column:
    """Check that all columns are non-null, in a form that supports Parquet predicate pushdown."""
    return reduce(and_, map(isnotnull, columns), lit(True))


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names of the true conditions in the given order, or an empty array if none."""
    # Unlike `array_compact`, removing a placeholder preserves whole-stage code generation.
    names = [
        when(condition, name).otherwise("") for name, condition in conditions.items()
    ]
    return array_remove(array(*names).cast("array<string>"), "")
