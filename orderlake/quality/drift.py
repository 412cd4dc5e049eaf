"""Detect distribution drift between batches, which row-level rules cannot catch."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, isnull, lit, when

from orderlake.functions.measures import null_to_zero, safe_divide, total
from orderlake.functions.text import lower_code, normalize_code
from orderlake.operators.joins import lookup_join, union_by_name
from orderlake.operators.keys import count_rows_per_key
from orderlake.sources.raw import read_raw
from orderlake.sources.schemas import CUSTOMERS, ORDERS, PAYMENTS, REVIEWS
from orderlake.storage.scratch import materialize

COLUMN_KEYS = ["table_name", "column_name"]


def count_values(
    table_name: str, df: DataFrame, monitored_cols: Mapping[str, Column]
) -> DataFrame:
    """Count rows per batch and value for each monitored column, given by name and expression."""
    values_df = df.withColumns(
        {name: expr.cast("string") for name, expr in monitored_cols.items()}
    )
    unpivoted_df = values_df.unpivot(
        "batch_no", list(monitored_cols), "column_name", "value"
    )
    counts = count_rows_per_key(unpivoted_df, ["column_name", "batch_no", "value"])
    return counts.withColumn("table_name", lit(table_name))


def compute_batch_drift(counts: DataFrame) -> DataFrame:
    """Compute each batch's per-column drift from materialized `count_values` output.

    `shift` is the total variation distance from all earlier batches combined: the fraction of the
    batch's rows that would have to change value to match their distribution. Null counts as a
    value. `shift` is 0 for identical distributions and null for the first batch.
    """
    row_count = col("row_count")

    def sum_prior_batches(count_col: Column, *keys: str) -> Column:
        window = Window.partitionBy(*COLUMN_KEYS, *keys).orderBy("batch_no")
        return null_to_zero(
            F.sum(count_col).over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    batch_sizes = (
        counts.groupBy(*COLUMN_KEYS, "batch_no")
        .agg(F.sum(row_count).alias("in_batch"))
        .withColumn("in_history", sum_prior_batches(col("in_batch")))
    )
    value_counts = counts.withColumn(
        "seen_before", sum_prior_batches(row_count, "value")
    )
    share_delta = safe_divide(row_count, "in_batch") - safe_divide(
        "seen_before", "in_history"
    )
    return (
        lookup_join(value_counts, batch_sizes, [*COLUMN_KEYS, "batch_no"])
        .groupBy(*COLUMN_KEYS, "batch_no")
        .agg(
            F.sum(row_count).alias("row_count"),
            safe_divide(
                total(when(isnull("value"), row_count)), F.sum(row_count)
            ).alias("null_share"),
            count_if(isnotnull("value") & (col("seen_before") == 0)).alias(
                "new_values"
            ),
            F.sum(when(share_delta < 0, 0.0).otherwise(share_delta)).alias("shift"),
        )
    )


def batch_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-batch drift in order statuses, customer states, payment types and review scores.

    An upstream export change can shift a distribution while passing every row-level rule.
    """
    has_customer = when(isnotnull("customer_id"), "filled")
    monitored_sources = [
        (
            ORDERS,
            {"order_status": lower_code("order_status"), "customer_id": has_customer},
        ),
        (CUSTOMERS, {"customer_state": normalize_code("customer_state")}),
        (PAYMENTS, {"payment_type": lower_code("payment_type")}),
        (REVIEWS, {"review_score": col("review_score")}),
    ]
    counts = union_by_name(
        count_values(source.raw_table, read_raw(spark, data_dir, source), columns)
        for source, columns in monitored_sources
    )
    return compute_batch_drift(materialize(counts, "value-counts"))
