"""Key quality metrics for orders, with drill-down reports for orphan and duplicate keys."""

from collections.abc import Sequence
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    lower,
    size,
    trim,
    when,
)

from orderlake.concurrency import run_concurrently
from orderlake.functions.conditions import true_condition_names
from orderlake.functions.measures import total
from orderlake.operators.joins import lookup_join, union_by_name
from orderlake.operators.keys import count_rows_per_key
from orderlake.sources.archive import restore_landing
from orderlake.sources.landing import SOURCE_FILE, get_unique_file_names, find_files
from orderlake.sources.literal import literal_frame
from orderlake.sources.raw import read_raw
from orderlake.sources.records import read_text_fields
from orderlake.sources.schemas import CUSTOMERS, ORDERS, TEXT, columns

KEY_PROBLEMS = (
    "null_order_id",
    "null_customer_id",
    "duplicate_order_id",
    "orphan_customer_id",
)
KEY_QUALITY_COUNTS = ("row_count", *KEY_PROBLEMS)


def compute_key_quality(
    orders: DataFrame,
    customers: DataFrame,
    by: Sequence[str] = (),
    known_as_of: str | None = None,
) -> DataFrame:
    """Compute the row count and four key quality metrics of the orders, overall or per `by` group.

    - `null_order_id` and `null_customer_id` count rows; empty and blank ids are not null.
    - `duplicate_order_id` counts extra rows, treating null as one id: three rows of an id add 2.
    - `orphan_customer_id` counts distinct ids with no matching customer; null never matches.

    `known_as_of` names a column in `by` that is also in `customers`, such as the batch number. A
    customer then matches only the groups at or after its first appearance.
    """
    row_count = col("row_count")
    order_id_metrics = count_rows_per_key(orders, [*by, "order_id"]).withColumns(
        {
            "null_order_id": when(isnull("order_id"), row_count),
            "duplicate_order_id": row_count - 1,
        }
    )
    as_of = col(known_as_of) if known_as_of else lit(0)
    first_seen = customers.groupBy("customer_id").agg(F.min(as_of).alias("known_since"))
    is_orphan = isnull("known_since") | (col("known_since") > as_of)
    customer_id_metrics = (
        count_rows_per_key(orders, [*by, "customer_id"])
        .join(first_seen, "customer_id", "left")
        .select(
            *by,
            when(isnull("customer_id"), row_count).alias("null_customer_id"),
            is_orphan.cast("bigint").alias("orphan_customer_id"),
        )
    )
    metrics = union_by_name([order_id_metrics, customer_id_metrics])
    return metrics.groupBy(*by).agg(
        *[total(name).alias(name) for name in KEY_QUALITY_COUNTS]
    )


def compute_orders_quality(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return one row with the four key quality metrics. The inputs only need the key columns."""
    return compute_key_quality(orders, customers).select(*KEY_PROBLEMS)


def check_orders_quality(orders: DataFrame, customers: DataFrame) -> dict[str, int]:
    """Return the four key quality metrics as a dict, computed in a single Spark action."""
    return compute_orders_quality(orders, customers).first().asDict()


def check_order_files(
    spark: SparkSession, orders_path: str | PathLike, customers_path: str | PathLike
) -> DataFrame:
    """Compute key quality metrics for each orders file against all the customers files.

    Each path is a file, a landing directory or a glob pattern. A file with no records gets zeros.
    """
    order_files = find_files(spark, orders_path, ORDERS.file_pattern)
    customer_files = find_files(spark, customers_path, CUSTOMERS.file_pattern)
    orders, customers = run_concurrently(
        spark,
        [
            lambda: read_text_fields(spark, order_files, ORDERS),
            lambda: read_text_fields(spark, customer_files, CUSTOMERS),
        ],
    )
    counts = compute_key_quality(orders, customers, by=[SOURCE_FILE])
    file_names = literal_frame(
        spark, zip(get_unique_file_names(order_files)), columns(source_file=TEXT)
    )
    counts_by_file = counts.withColumnRenamed(SOURCE_FILE, "source_file")
    return file_names.join(counts_by_file, "source_file", "left").fillna(0)


def find_orphan_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Find orphan customer ids and suggest existing ids that differ only in case or padding."""
    customer_ids = customers.select("customer_id").distinct()
    orphans = (
        lookup_join(orders, customer_ids, ["customer_id"], "left_anti")
        .groupBy("customer_id")
        .agg(
            count("*").alias("row_count"),
            count_distinct("order_id").alias("order_count"),
            F.min("batch_no").alias("first_batch"),
            F.max("batch_no").alias("last_batch"),
        )
    )
    normalized_id = lower(trim("customer_id")).alias("spelling")
    suggestions = customers.groupBy(normalized_id).agg(
        F.min("customer_id").alias("suggested_customer_id")
    )
    return lookup_join(
        orphans.select("*", normalized_id), suggestions, ["spelling"]
    ).drop("spelling")


def classify_duplicates(
    records: DataFrame,
    key: str,
    compare_columns: Sequence[str],
    may_change: Sequence[str] = (),
) -> DataFrame:
    """Classify each duplicate key by how its records differ in `compare_columns`.

    The kind is `copy` if they are identical, `conflict` if a column outside `may_change` has
    different non-null values, and otherwise `progress`: nulls were filled or a status was updated.
    """
    variants = count_rows_per_key(
        records.filter(isnotnull(key)), [key, *compare_columns]
    )
    conflicts = {
        name: F.min(name) != F.max(name)
        for name in compare_columns
        if name not in may_change
    }
    key_stats = variants.groupBy(key).agg(
        F.sum("row_count").alias("record_count"),
        count("*").alias("variant_count"),
        true_condition_names(conflicts).alias("conflicting_columns"),
    )
    kind = (
        when(col("variant_count") == 1, "copy")
        .when(size("conflicting_columns") > 0, "conflict")
        .otherwise("progress")
    )
    return key_stats.filter("record_count > 1").withColumn("kind", kind)


def orders_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the four key quality metrics across all raw order records.

    This job only reports counts: it does not drop rows or fail on bad data.
    """
    return compute_orders_quality(
        read_raw(spark, data_dir, ORDERS), read_raw(spark, data_dir, CUSTOMERS)
    )


def orders_csv_quality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, duplicate and orphan keys in each orders file in the landing directory.

    It reads the files directly, so a delivery can be validated before ingestion.
    """
    landing_dir = restore_landing(spark, data_dir, [ORDERS, CUSTOMERS])
    return check_order_files(spark, landing_dir, landing_dir)


def orphan_customer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the unknown customer ids in the orders, with their reach and a suggested repair.

    Many differ from a real id only in case or padding.
    """
    return find_orphan_customers(
        read_raw(spark, data_dir, ORDERS), read_raw(spark, data_dir, CUSTOMERS)
    )


def duplicate_order_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the repeated order ids into harmless ones and those whose records disagree.

    Keeping the latest record is safe for the first kind, and hides a question for the second.
    """
    compare_columns = [name for name in ORDERS.schema.names if name != "order_id"]
    orders = read_raw(spark, data_dir, ORDERS)
    return classify_duplicates(
        orders, "order_id", compare_columns, may_change=["order_status"]
    )
