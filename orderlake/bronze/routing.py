"""Route arbitrarily named files to bronze by detecting each file's source from its header."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    col,
    count,
    lit,
    size,
    when,
)

from orderlake.bronze.ingest import BAD_COLUMNS, bronze_table, ingest_files
from orderlake.functions.csv_text import normalize_header
from orderlake.operators.joins import union_by_name
from orderlake.sources.archive import restore_landing
from orderlake.sources.headers import read_headers
from orderlake.sources.landing import SOURCE_FILE, get_unique_file_names, find_files
from orderlake.sources.literal import literal_frame
from orderlake.sources.records import read_records
from orderlake.sources.schemas import CSV_SOURCES, TEXT, Source, columns
from orderlake.storage.lakehouse import BRONZE, Lakehouse
from orderlake.storage.scratch import materialize


def detect_source(header: Column) -> Column:
    """Return the source with over half its columns in `header`; null if none or several match."""

    def match_source(source: Source) -> Column:
        match_count = size(array_intersect(header, lit(source.schema.names)))
        return when(2 * match_count > len(source.schema), source.name)

    matches = array_compact(array(*map(match_source, CSV_SOURCES)))
    return when(size(matches) == 1, matches[0])


def route_files(lake: Lakehouse, landing_dir: str) -> DataFrame:
    """Append each new CSV file to its source's bronze table, mapping fields by header name.

    Unmatched files are skipped and listed in `unrecognized_files`. Sources with no files are listed
    in `missing_sources`. Returns each file's source, row count and non-empty value count.
    """
    spark = lake.spark
    paths = find_files(spark, landing_dir)
    headers_df = read_headers(spark, paths, skip_blank_lines=True)
    normalized_df = headers_df.withColumn("header", normalize_header("header"))
    routes_df = materialize(
        normalized_df.withColumn("source_name", detect_source(col("header"))), "routes"
    )

    path_by_name = dict(zip(get_unique_file_names(paths), paths, strict=True))
    routed_paths = {
        name: [] for name in [None, *[source.name for source in CSV_SOURCES]]
    }
    for file_name, source_name in routes_df.drop("header").collect():
        routed_paths[source_name].append(path_by_name[file_name])
    skipped_counts_df = (
        read_records(spark, routed_paths.pop(None)).groupBy(SOURCE_FILE).count()
    )
    paths_by_source = {source: routed_paths[source.name] for source in CSV_SOURCES}
    ingest_files(lake, paths_by_source, headers=routes_df.drop("source_name"))

    skipped_df = routes_df.filter("source_name IS NULL").join(
        skipped_counts_df, SOURCE_FILE, "left"
    )
    missing_sources = [(name,) for name in routed_paths if not routed_paths[name]]
    reports = {
        "unrecognized_files": skipped_df.selectExpr(
            SOURCE_FILE, "header", "nvl(count, 0) AS row_count"
        ),
        "missing_sources": literal_frame(
            spark, missing_sources, columns(source_name=TEXT)
        ),
    }
    unrecognized_df = lake.write_all(BRONZE, reports)["unrecognized_files"].drop(
        "header"
    )
    counts_df = union_by_name(
        [
            *[_count_ingested_per_file(lake, source) for source in CSV_SOURCES],
            unrecognized_df,
        ]
    )
    report_df = routes_df.drop("header").join(counts_df, SOURCE_FILE, "left").fillna(0)
    return report_df.withColumnRenamed(SOURCE_FILE, "source_file")


def bronze_route_files(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Ingest each CSV file into the bronze table matching its header, regardless of file name.

    Use this when senders do not follow the file naming convention or column order.
    """
    return route_files(
        lake or Lakehouse.scratch(spark), restore_landing(spark, data_dir)
    )


def _count_ingested_per_file(lake: Lakehouse, source: Source) -> DataFrame:
    """Count ingested rows and non-empty fields per file, including fields that failed to parse."""
    value_count = sum(map(count, source.schema.names), F.sum(size(BAD_COLUMNS)))
    grouped_by_file = bronze_table(lake, source).read().groupBy(SOURCE_FILE)
    return grouped_by_file.agg(
        count("*").alias("row_count"), value_count.alias("value_count")
    )
