"""Totals and ratios that keep monetary amounts exact and handle empty groups safely."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, try_divide

MONEY = "decimal(18,2)"


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def to_money(amount: Column | str) -> Column:
    """Cast an amount to the marts' `MONEY` type, treating null as 0."""
    return null_to_zero(amount).cast(MONEY)


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 for empty or all-null groups."""
    return null_to_zero(F.sum(value))


def sum_money(amount: Column | str) -> Column:
    """Sum amounts exactly as `MONEY`, returning 0 for empty or all-null groups."""
    return to_money(F.sum(amount))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator` as a double, or null if `denominator` is 0."""
    return try_divide(
        call_function("double", numerator), call_function("double", denominator)
    )
