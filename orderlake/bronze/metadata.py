"""Ingestion metadata for bronze rows: lineage columns and a content hash to detect duplicates."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    count,
    current_timestamp,
    lit,
    regexp_extract,
    sha2,
    to_json,
    unix_micros,
    when,
)
from pyspark.sql.types import TimestampType

from orderlake.functions.measures import total
from orderlake.operators.joins import lookup_join
from orderlake.operators.keys import count_rows_per_key
from orderlake.sources.archive import restore_landing
from orderlake.sources.landing import SOURCE_FILE, find_files
from orderlake.sources.records import read_text_fields
from orderlake.sources.schemas import ORDERS

BATCH_ID = "_batch_id"
INGESTED_AT = "_ingested_at"
ROW_HASH = "_row_hash"


def add_ingestion_metadata(
    df: DataFrame, ingested_at: datetime | None = None, hash_cols: Sequence[Column] = ()
) -> DataFrame:
    """Add the batch ID, ingestion timestamp and row hash to a DataFrame with `_source_file`.

    The batch ID is the DELIVERY part of the file name, `SOURCE-DELIVERY-PART.csv`. The timestamp
    defaults to now. The hash covers `hash_cols`, by default all columns except `_source_file`.
    """
    hash_cols = hash_cols or [
        _cast_to_string(df, name) for name in df.columns if name != SOURCE_FILE
    ]
    return df.withColumns(
        {
            BATCH_ID: regexp_extract(SOURCE_FILE, r"-([^-.]*)", 1),
            INGESTED_AT: lit(ingested_at) if ingested_at else current_timestamp(),
            # Serialize as a JSON array so field boundaries and nulls are unambiguous.
            ROW_HASH: sha2(to_json(array(*hash_cols)), 256),
        }
    )


def count_redelivered_rows(df: DataFrame) -> DataFrame:
    """Count each file's rows and how many duplicate a row in a file whose name sorts earlier."""
    # Pre-aggregation limits each window partition to one row per file, regardless of duplicates.
    first_file = F.min(SOURCE_FILE).over(Window.partitionBy(ROW_HASH))
    row_count = col("row_count")
    is_redelivered = col("first_file") < col(SOURCE_FILE)
    return (
        count_rows_per_key(df, [ROW_HASH, SOURCE_FILE])
        .withColumn("first_file", first_file)
        .groupBy(col(SOURCE_FILE).alias("source_file"))
        .agg(
            F.sum(row_count).alias("row_count"),
            total(when(is_redelivered, row_count)).alias("redelivered_rows"),
            bool_and(is_redelivered).alias("adds_nothing"),
        )
    )


def bronze_metadata(
    spark: SparkSession,
    data_dir: str,
    ingested_at: datetime = datetime(2024, 8, 1, tzinfo=UTC),
) -> DataFrame:
    """Return each landed order record's lineage, row hash and number of identical records.

    Fields are compared as strings, so different unparseable timestamps produce different hashes.
    """
    orders_df = add_ingestion_metadata(
        _read_orders_as_strings(spark, data_dir), ingested_at
    )
    duplicates_df = (
        orders_df.groupBy(ROW_HASH).agg(count("*").alias("copies")).filter("copies > 1")
    )
    return lookup_join(orders_df, duplicates_df, [ROW_HASH]).select(
        "order_id",
        col(SOURCE_FILE).alias("source_file"),
        col(BATCH_ID).alias("batch_id"),
        col(INGESTED_AT).alias("ingested_at"),
        col(ROW_HASH).alias("row_hash"),
        coalesce("copies", lit(1)).alias("copy_count"),
    )


def bronze_redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which orders landing files fully or partially duplicate earlier ones.

    Ingestion identifies files by name, so it does not detect a file resent under a new name.
    """
    return count_redelivered_rows(
        add_ingestion_metadata(_read_orders_as_strings(spark, data_dir))
    )


def _read_orders_as_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = find_files(
        spark, restore_landing(spark, data_dir, [ORDERS]), ORDERS.file_pattern
    )
    return read_text_fields(spark, paths, ORDERS)


def _cast_to_string(df: DataFrame, col_name: str) -> Column:
    is_timestamp = isinstance(df.schema[col_name].dataType, TimestampType)
    return (unix_micros(col_name) if is_timestamp else col(col_name)).cast("string")
