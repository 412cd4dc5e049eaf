"""Data profiling for CSV files and table columns."""

from collections.abc import Sequence
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    length,
    posexplode,
    size,
    trim,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, StructField, TimestampType

from orderlake.operators.joins import union_by_name
from orderlake.operators.keys import count_rows_per_key
from orderlake.sources.archive import restore_landing
from orderlake.sources.headers import read_headers
from orderlake.sources.landing import SOURCE_FILE, find_files
from orderlake.sources.literal import literal_frame
from orderlake.sources.raw import read_raw
from orderlake.sources.records import count_records
from orderlake.sources.schemas import CSV_SOURCES, FLAG, INT, TEXT, columns


def count_file_records(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """Count the records after the header in each non-empty file, and how many are empty lines."""
    return count_records(spark, files).select(
        col(SOURCE_FILE).alias("file_name"),
        (col("records") - 1).alias("row_count"),
        col("empty_lines").alias("blank_count"),
    )


def read_file_layouts(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """Read each file's header verbatim, preserving duplicate names and any byte-order mark."""
    return read_headers(spark, files, keep_byte_order_mark=True).select(
        col(SOURCE_FILE).alias("file_name"),
        size("header").alias("column_count"),
        col("header").alias("column_names"),
    )


def profile_csv(spark: SparkSession, path: str | PathLike) -> DataFrame:
    """Return the record count and header of a CSV file, or of each in a directory, sorted by name.

    No schema is needed. It counts records rather than lines, as a quoted field may be multiline.
    """
    files = find_files(spark, path)
    profiles = count_file_records(spark, files).join(
        read_file_layouts(spark, files), "file_name", "right"
    )
    return profiles.fillna(0).orderBy("file_name")


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Compute row, null, blank and exact distinct counts and max string length per table column.

    All tables are unpivoted and counted by value in one shuffle, regardless of the column count.
    """
    fields = dict(
        enumerate((table, field) for table in tables for field in tables[table].schema)
    )

    def unpivot_table(name: str) -> DataFrame:
        exprs = [
            f"{i}, {_as_text(field)}"
            for i, (table, field) in fields.items()
            if table == name
        ]
        return tables[name].selectExpr(
            f"stack({len(exprs)}, {', '.join(exprs)}) AS (no, value)"
        )

    value_counts = count_rows_per_key(
        union_by_name(map(unpivot_table, tables)), ["no", "value"]
    )
    row_count = col("row_count")
    column_stats = value_counts.groupBy("no").agg(
        F.sum(row_count).alias("row_count"),
        F.sum(when(isnull("value"), row_count)).alias("null_count"),
        F.sum(when(trim("value") == "", row_count)).alias("blank_count"),
        count("value").alias("distinct_count"),
        F.max(length("value")).alias("max_length"),
    )
    metadata = [
        (i, table, field.name, field.dataType == TEXT)
        for i, (table, field) in fields.items()
    ]
    metadata_schema = columns(no=INT, table_name=TEXT, column_name=TEXT, is_text=FLAG)
    return (
        literal_frame(value_counts.sparkSession, metadata, metadata_schema)
        .join(column_stats, "no", "left")
        .fillna(0, ["row_count", "null_count", "blank_count", "distinct_count"])
        .withColumn("max_length", when(col("is_text"), col("max_length")))
        .drop("no", "is_text")
    )


def csv_directory_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the record count and header of each CSV file in the landing directory.

    It needs no schema, so run it first on an unfamiliar delivery.
    """
    return profile_csv(spark, restore_landing(spark, data_dir))


def csv_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records of every CSV file in the landing directory."""
    return count_file_records(
        spark, find_files(spark, restore_landing(spark, data_dir))
    )


def csv_header_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the column names and positions of each landing file, without reading data rows."""
    layouts = read_file_layouts(
        spark, find_files(spark, restore_landing(spark, data_dir))
    )
    exploded_names = posexplode("column_names").alias("column_no", "column_name")
    inventory = layouts.select("file_name", "column_count", exploded_names)
    return inventory.withColumn("column_no", col("column_no") + 1)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness, cardinality and maximum length of every source column.

    Use the results to choose keys, data types and quality rules.
    """
    return profile_columns(
        {
            source.raw_table: read_raw(spark, data_dir, source).select(
                *source.schema.names
            )
            for source in CSV_SOURCES
        }
    )


def _as_text(field: StructField) -> str:
    """Return SQL that casts a column to strings that are equal if and only if the values are."""
    expr = f"`{field.name}`"
    if isinstance(field.dataType, TimestampType):
        expr = f"unix_micros({expr})"
    elif isinstance(field.dataType, DoubleType | FloatType):
        expr = f"if({expr} = 0, 0, {expr})"
    return f"string({expr})"
