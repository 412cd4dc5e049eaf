"""Detect schema drift in CSV files and load them by header name."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_except,
    col,
    concat,
    create_map,
    get,
    lit,
    substring_index,
    transform,
    when,
)

from orderlake.functions.csv_text import (
    field_at,
    first_position,
    parse_field,
    split_fields,
    normalize_header,
)
from orderlake.operators.joins import lookup_join
from orderlake.sources.archive import restore_landing
from orderlake.sources.headers import read_headers
from orderlake.sources.landing import SOURCE_FILE, find_files
from orderlake.sources.records import read_lines
from orderlake.sources.schemas import CSV_SOURCES, ORDERS, Source
from orderlake.storage.lakehouse import BRONZE, Lakehouse


def detect_header_drift(
    spark: SparkSession, landing_dir: str, sources: Sequence[Source] = CSV_SOURCES
) -> DataFrame:
    """Compare each file's header with its schema to find missing, unexpected and moved columns.

    Case, surrounding whitespace and a byte-order mark are ignored. Only the headers are read.
    """
    files = [
        file
        for source in sources
        for file in find_files(spark, landing_dir, source.file_pattern)
    ]
    columns_by_source = create_map(
        *[
            lit(part)
            for source in sources
            for part in (source.name, source.schema.names)
        ]
    )
    source_name = substring_index(SOURCE_FILE, "-", 1)
    layouts = read_headers(spark, files).select(
        col(SOURCE_FILE).alias("source_file"),
        source_name.alias("source_name"),
        normalize_header("header").alias("found"),
        columns_by_source[source_name].alias("expected"),
    )
    actual = col("found")
    expected = col("expected")
    return layouts.select(
        "source_file",
        "source_name",
        array_except(expected, actual).alias("missing_columns"),
        F.filter(actual, lambda name: ~array_contains(expected, name)).alias(
            "unexpected_columns"
        ),
        F.filter(expected, lambda name, idx: first_position(actual, name) != idx).alias(
            "moved_columns"
        ),
        (actual == expected).alias("header_ok"),
    )


def load_by_header(spark: SparkSession, path: str, source: Source) -> DataFrame:
    """Load CSV files of any layout, mapping fields to schema columns by header name.

    Columns missing from a file are null; renames are not inferred. Non-empty fields under
    unmapped headers are preserved in `extra_fields` as `name=value`.
    """
    files = find_files(spark, path, source.file_pattern)
    headers = read_headers(spark, files, skip_blank_lines=True)
    header_names = col("_names")
    layouts = headers.select(
        SOURCE_FILE, normalize_header("header").alias("_names")
    ).withColumn(
        "_positions",
        transform(
            lit(source.schema.names), lambda name: first_position(header_names, name)
        ),
    )
    records = lookup_join(read_lines(spark, files), layouts, [SOURCE_FILE])

    def format_extra_field(name: Column, idx: Column) -> Column:
        is_mapped = array_contains(array_compact("_positions"), idx)
        return when(~is_mapped, concat(name, lit("="), field_at("_fields", idx)))

    mapped_columns = [
        parse_field(field_at("_fields", get("_positions", idx)), field.dataType).alias(
            field.name
        )
        for idx, field in enumerate(source.schema)
    ]
    return records.withColumn("_fields", split_fields(col("record"))).select(
        col(SOURCE_FILE).alias("source_file"),
        *mapped_columns,
        array_compact(transform(header_names, format_extra_field)).alias(
            "extra_fields"
        ),
    )


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing, unexpected and moved columns in each landing file.

    The loaders map columns by position, so a file with swapped columns would otherwise load
    silently.
    """
    return detect_header_drift(spark, restore_landing(spark, data_dir, CSV_SOURCES))


def bronze_schema_evolution(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Load order files with differing schemas into one table, mapping columns by header name.

    Use this for files flagged by `csv_header_drift`.
    """
    lake = lake or Lakehouse.scratch(spark)
    orders = load_by_header(spark, restore_landing(spark, data_dir, [ORDERS]), ORDERS)
    return lake.write(BRONZE, "orders_by_header", orders)
