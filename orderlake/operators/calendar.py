"""Helpers for DataFrames with one row per day, whose size is bounded by the date range."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    lead,
    lit,
    sequence,
    when,
)


def fill_missing_days(daily: DataFrame, date_col: str) -> DataFrame:
    """Add a zero-filled row for each missing date between the first and last dates."""
    next_date = lead(date_col).over(Window.orderBy(date_col))
    gaps = daily.withColumn("_days", coalesce(datediff(next_date, date_col), lit(1)))
    exploded = gaps.withColumn("_offset", explode(sequence(lit(0), col("_days") - 1)))
    counts = [
        when(col("_offset") == 0, col(name)).otherwise(0).alias(name)
        for name in daily.columns
        if name != date_col
    ]
    return exploded.select(date_add(date_col, "_offset").alias(date_col), *counts)
