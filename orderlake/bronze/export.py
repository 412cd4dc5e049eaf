"""Export file-ingested bronze tables as the raw tables that other jobs read."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number

from orderlake.bronze.events import EVENTS
from orderlake.bronze.ingest import ingest_folder
from orderlake.concurrency import run_concurrently
from orderlake.functions.conditions import all_not_null
from orderlake.functions.measures import total
from orderlake.operators.deduplicate import latest
from orderlake.operators.joins import lookup_join, union_by_name
from orderlake.sources.archive import restore_landing
from orderlake.sources.landing import SOURCE_FILE
from orderlake.sources.raw import raw_path, read_raw
from orderlake.sources.records import RECORD_POSITION
from orderlake.sources.schemas import CSV_SOURCES, CUSTOMER_FEED, WEB_EVENTS, Source
from orderlake.storage.files import read_folders
from orderlake.storage.lakehouse import BRONZE, Lakehouse
from orderlake.storage.scratch import new_scratch_folder

# Each file gets its own range of record numbers, with one number per byte.
RECORD_NUMBERS_PER_FILE = 2**40


def assign_record_numbers(bronze_df: DataFrame) -> DataFrame:
    """Assign file-ingested records a `record_no` ordered by batch, file name and position.

    Each file block is numbered independently, starting from its offset, so the sequence has gaps.
    Historical records keep their numbers, and the new numbers start above them.
    """
    unnumbered_df = bronze_df.filter("record_no IS NULL")
    # This unpartitioned window only processes one row per file.
    file_rank = (
        row_number().over(Window.orderBy("batch_no", SOURCE_FILE)).cast("bigint")
    )
    files_df = unnumbered_df.select("batch_no", SOURCE_FILE).distinct()
    offsets_df = files_df.select(
        SOURCE_FILE, (file_rank * RECORD_NUMBERS_PER_FILE).alias("_start")
    )
    block = col(RECORD_POSITION)["block"]
    row_no = row_number().over(
        Window.partitionBy(SOURCE_FILE, block).orderBy(RECORD_POSITION)
    )
    joined_df = lookup_join(unnumbered_df, offsets_df, [SOURCE_FILE])
    numbered_df = joined_df.withColumn(
        "record_no", col("_start") + block + row_no
    ).drop("_start")
    return numbered_df.union(bronze_df.filter("record_no IS NOT NULL"))


def to_raw_table(bronze_df: DataFrame, source: Source) -> DataFrame:
    """Convert a bronze table to the `raw_NAME` schema.

    Keyed sources delivered as full exports, such as the catalogue, are deduplicated to the latest
    row per key. All other sources keep every record.
    """
    records_df = assign_record_numbers(bronze_df) if source.keys else bronze_df
    if source.keys and not source.batched:
        records_df = latest(records_df, source.keys)
    return records_df.select(*source.raw_schema.names)


def export_raw_tables(lake: Lakehouse, data_dir: str) -> DataFrame:
    """Export the nine bronze tables to a new data directory and return their row counts.

    `keyless_rows` counts the rows dropped from full-export sources because of a null key. The event
    log is also exported if it has been ingested. The change log is written as an empty table.
    """
    spark = lake.spark

    def export_source(source: Source) -> None:
        if source in CSV_SOURCES:
            df = to_raw_table(lake.read(BRONZE, source.bronze_table), source)
        elif source is WEB_EVENTS and lake.table(BRONZE, EVENTS).commits:
            df = lake.read(BRONZE, EVENTS).select(*source.schema.names)
        else:
            df = read_folders(spark, [], source.raw_schema)
        df.write.parquet(raw_path(data_dir, source))

    sources = (*CSV_SOURCES, CUSTOMER_FEED, WEB_EVENTS)
    run_concurrently(spark, [partial(export_source, source) for source in sources])
    count_dfs = []
    for source in CSV_SOURCES:
        name_col = lit(source.raw_table).alias("table_name")
        count = F.count("*")
        count_dfs.append(
            read_raw(spark, data_dir, source).agg(name_col, count.alias("row_count"))
        )
        if source.keys and not source.batched:
            null_key_df = lake.read(BRONZE, source.bronze_table).filter(
                ~all_not_null(source.keys)
            )
            count_dfs.append(null_key_df.agg(name_col, count.alias("keyless_rows")))
    sum_exprs = [
        total(column).alias(column) for column in ("row_count", "keyless_rows")
    ]
    return union_by_name(count_dfs).groupBy("table_name").agg(*sum_exprs)


def bronze_raw_export(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None, target: str = ""
) -> DataFrame:
    """Ingest the CSV files and export them as raw tables to `target` (scratch space by default).

    This lets every other job run on data that was delivered only as files.
    """
    lake = lake or Lakehouse.scratch(spark)
    ingest_folder(lake, restore_landing(spark, data_dir, CSV_SOURCES))
    return export_raw_tables(lake, target or new_scratch_folder(spark, "raw"))
