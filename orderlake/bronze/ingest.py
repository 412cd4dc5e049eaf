"""Ingest CSV files into bronze. All records are loaded, and malformed ones keep their raw text."""

import logging
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_distinct,
    count_if,
    current_timestamp,
    inline,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from orderlake.bronze.metadata import (
    BATCH_ID,
    INGESTED_AT,
    ROW_HASH,
    add_ingestion_metadata,
)
from orderlake.concurrency import run_concurrently
from orderlake.functions.conditions import true_condition_names
from orderlake.functions.csv_text import (
    field_at,
    first_position,
    parse_field,
    split_fields,
)
from orderlake.functions.measures import null_to_zero
from orderlake.operators.joins import lookup_join, union_by_name
from orderlake.sources.archive import restore_landing
from orderlake.sources.landing import (
    SOURCE_FILE,
    get_unique_file_names,
    find_files,
    load_orders,
)
from orderlake.sources.literal import literal_frame
from orderlake.sources.raw import raw_path, read_raw
from orderlake.sources.records import RECORD_POSITION, read_lines, read_records
from orderlake.sources.schemas import (
    BIGINT,
    CSV_SOURCES,
    INT,
    ORDERS,
    TEXT,
    TIME,
    Source,
    columns,
)
from orderlake.storage.files import base_name
from orderlake.storage.lakehouse import BRONZE, Lakehouse, quarantine_name
from orderlake.storage.tables import Table

FIELD_COUNT = "_field_count"
BAD_COLUMNS = "_bad_columns"
RAW_RECORD = "_raw_record"

# File name patterns keyed by source name, overriding the default `SOURCE-*.csv`.
Patterns = Mapping[str, str] | None

# Metadata columns added to each source in bronze. Only historical records have a `record_no`.
_METADATA = {
    "record_no": BIGINT,
    "batch_no": INT,
    SOURCE_FILE: TEXT,
    RECORD_POSITION: columns(block=BIGINT, position=BIGINT),
    FIELD_COUNT: INT,
    RAW_RECORD: TEXT,
    BAD_COLUMNS: ArrayType(TEXT),
    BATCH_ID: TEXT,
    INGESTED_AT: TIME,
    ROW_HASH: TEXT,
}
_LANDED_FILES_SCHEMA = columns(source_name=TEXT, source_file=TEXT)
_FILE_LOAD_PREFIX = "files."

logger = logging.getLogger(__name__)


def bronze_table(lake: Lakehouse, source: Source) -> Table:
    """Return the source's bronze table, which holds both file-ingested and historical records."""
    schema = StructType([*source.schema, *columns(**_METADATA)])
    return lake.table(BRONZE, source.bronze_table, schema)


def parse_records(
    records_df: DataFrame, source: Source, ingested_at: datetime | None = None
) -> DataFrame:
    """Parse raw records into the source's schema and add ingestion metadata.

    Fields are mapped by position, or by name if the input has a `header` column.
    `_bad_columns` lists the fields that failed type conversion. `_raw_record` holds the original
    text of records with such a field or the wrong `_field_count`, and is null otherwise.
    """
    names = source.schema.names
    positions, expected_field_count = range(len(names)), len(names)
    if "header" in records_df.columns:
        positions = [first_position(F.col("header"), lit(name)) for name in names]
        expected_field_count = size("header")
    raw_fields = {
        name: field_at("_fields", i) for name, i in zip(names, positions, strict=True)
    }
    typed_df = records_df.withColumn("_fields", split_fields(F.col("record"))).select(
        "*",
        *[
            parse_field(raw_fields[col.name], col.dataType).alias(col.name)
            for col in source.schema
        ],
        size("_fields").alias(FIELD_COUNT),
    )
    parse_failures = {
        column.name: raw_fields[column.name].isNotNull() & isnull(column.name)
        for column in source.schema
        if column.dataType != TEXT
    }
    is_malformed = (F.col(FIELD_COUNT) != expected_field_count) | (
        size(BAD_COLUMNS) > 0
    )
    flagged_df = typed_df.withColumn(
        BAD_COLUMNS, true_condition_names(parse_failures)
    ).withColumn(RAW_RECORD, when(is_malformed, F.col("record")))
    sequence_cols = {
        "record_no": lit(None).cast(BIGINT),
        "batch_no": null_to_zero(F.col(BATCH_ID).try_cast(INT)),
    }
    enriched_df = add_ingestion_metadata(
        flagged_df, ingested_at, list(raw_fields.values())
    )
    return enriched_df.withColumns(sequence_cols).select(*names, *_METADATA)


def ingest_files(
    lake: Lakehouse,
    paths_by_source: Mapping[Source, Sequence[str]],
    ingested_at: datetime | None = None,
    headers: DataFrame | None = None,
) -> list[DataFrame]:
    """Append new files to their sources' bronze tables and return those tables.

    Ingested files are tracked by name in the small manifest table `landed_files`. If `headers`
    (a DataFrame of `_source_file` and `header`) is given, fields are mapped by name.
    """
    spark = lake.spark
    load_id = _FILE_LOAD_PREFIX + uuid4().hex[:12]
    tables = {source: bronze_table(lake, source) for source in paths_by_source}
    pending_files = [
        (source.name, name, path)
        for source, paths in paths_by_source.items()
        for name, path in zip(get_unique_file_names(paths), paths, strict=True)
    ]
    manifest = _sync_landed_files(lake, tables)
    if manifest.commits:
        files_df = literal_frame(
            spark, pending_files, StructType([*_LANDED_FILES_SCHEMA]).add("path", TEXT)
        )
        pending_files = files_df.join(
            manifest.read(), _LANDED_FILES_SCHEMA.names, "left_anti"
        ).collect()

    def append_files(source: Source, table: Table) -> DataFrame:
        new_paths = [path for name, _, path in pending_files if name == source.name]
        if new_paths or not table.commits:
            df = read_records(spark, new_paths)
            df = df if headers is None else lookup_join(df, headers, [SOURCE_FILE])
            table.append(parse_records(df, source, ingested_at), load_id)
        return table.publish()

    bronze_dfs = run_concurrently(
        spark, [partial(append_files, *pair) for pair in tables.items()]
    )
    if any(table.has(load_id) for table in tables.values()):
        manifest.append(
            literal_frame(
                spark, [row[:2] for row in pending_files], _LANDED_FILES_SCHEMA
            ).coalesce(1),
            load_id,
        )
        manifest.publish()
    return bronze_dfs


def ingest_folder(
    lake: Lakehouse,
    landing_dir: str,
    sources: Sequence[Source] = CSV_SOURCES,
    patterns: Patterns = None,
    ingested_at: datetime | None = None,
) -> list[DataFrame]:
    """Ingest a directory's sources concurrently and return their bronze tables in the same order.

    Reruns are idempotent. Logs a warning for each source whose pattern matches no files.
    """
    globs = {source.name: source.file_pattern for source in sources} | dict(
        patterns or {}
    )
    if len(globs) > len(sources):
        raise ValueError(
            f"There is a pattern for the unknown source {list(globs)[-1]!r}"
        )
    files = {
        source: find_files(lake.spark, landing_dir, globs[source.name])
        for source in sources
    }
    for source in sources:
        if not files[source]:
            logger.warning("No file in %s matches %s", landing_dir, globs[source.name])
    return ingest_files(lake, files, ingested_at)


def ingest_source(
    lake: Lakehouse,
    landing_dir: str,
    source: Source,
    ingested_at: datetime | None = None,
) -> DataFrame:
    """Ingest new files for a single source and return its bronze table."""
    return ingest_folder(lake, landing_dir, [source], ingested_at=ingested_at)[0]


def ingest_history(lake: Lakehouse, data_dir: str, source: Source) -> Table:
    """Backfill missing batches from the source's raw table and return the bronze table."""
    table = bronze_table(lake, source)
    metadata_cols = {
        SOURCE_FILE: lit(base_name(raw_path(data_dir, source))),
        BATCH_ID: F.col("batch_no").cast("string"),
        INGESTED_AT: current_timestamp(),
    }
    records_df = read_raw(lake.spark, data_dir, source).withColumns(metadata_cols)
    lake.append_batches(table, records_df.to(table.schema))
    table.publish()
    return table


def build_ingest_report(
    lake: Lakehouse, sources: Sequence[Source] = CSV_SOURCES
) -> DataFrame:
    """Count files, rows, and rows with the wrong number of fields for each bronze table."""
    return union_by_name(
        lake.read(BRONZE, source.bronze_table).agg(
            lit(source.bronze_table).alias("table_name"),
            count_distinct(SOURCE_FILE).alias("file_count"),
            count("*").alias("row_count"),
            count_if(F.col(FIELD_COUNT) != len(source.schema)).alias("ragged_count"),
        )
        for source in sources
    )


def find_malformed_records(lines_df: DataFrame, source: Source) -> DataFrame:
    """Return the records that permissive parsing would silently pad, truncate or null out."""
    parsed_df = parse_records(lines_df, source)
    error_details = struct(
        F.col(SOURCE_FILE).alias("source_file"),
        F.col(RAW_RECORD).alias("raw_record"),
        F.col(FIELD_COUNT).alias("field_count"),
        F.col(BAD_COLUMNS).alias("bad_columns"),
    )
    # Predicate pushdown would move a plain filter below the parsing and re-split per field.
    return parsed_df.select(inline(when(isnotnull(RAW_RECORD), array(error_details))))


def load_orders_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the orders landing files as one typed row per line, without dropping any."""
    return load_orders(spark, restore_landing(spark, data_dir, [ORDERS]))


def bronze_ingest(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Append each source's new files to its bronze table and return per-table counts.

    No records are rejected, so silver can be rebuilt under new rules without the source files.
    """
    lake = lake or Lakehouse.scratch(spark)
    ingest_folder(lake, restore_landing(spark, data_dir, CSV_SOURCES))
    return build_ingest_report(lake)


def bronze_malformed_orders(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Quarantine order records with an unparseable timestamp or a field count other than eight.

    These load silently with nulls, and the sender needs their raw text to fix the export.
    """
    lake = lake or Lakehouse.scratch(spark)
    paths = find_files(
        spark, restore_landing(spark, data_dir, [ORDERS]), ORDERS.file_pattern
    )
    malformed_df = find_malformed_records(read_lines(spark, paths), ORDERS)
    return lake.write(BRONZE, quarantine_name(ORDERS.bronze_table), malformed_df)


def _sync_landed_files(lake: Lakehouse, tables: Mapping[Source, Table]) -> Table:
    """Return the file manifest, backfilling from bronze any entries missed by interrupted loads."""
    manifest = lake.table(BRONZE, "landed_files", _LANDED_FILES_SCHEMA)
    recorded_ids = set(manifest.batches())
    for source, table in tables.items():
        for load_id in table.batches():
            if load_id.startswith(_FILE_LOAD_PREFIX) and recorded_ids.isdisjoint(
                [load_id, f"{load_id}.{source.name}"]
            ):
                files_df = (
                    table.read_batch(load_id)
                    .select(lit(source.name), SOURCE_FILE)
                    .distinct()
                )
                manifest.append(
                    files_df.toDF(*_LANDED_FILES_SCHEMA.names),
                    f"{load_id}.{source.name}",
                )
    return manifest
