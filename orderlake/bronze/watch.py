"""Watch a landing directory and append each new file to bronze exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from orderlake.bronze.ingest import bronze_table, ingest_files
from orderlake.sources.landing import SOURCE_FILE
from orderlake.sources.schemas import ORDERS, Source
from orderlake.storage.files import Files, escape_glob
from orderlake.storage.lakehouse import Lakehouse
from orderlake.streaming.replay import replay_files
from orderlake.streaming.runner import FILE_STREAM_OPTIONS, run_available_now

_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def ingest_new_files(
    lake: Lakehouse, landing_dir: str, source: Source, pattern: str | None = None
) -> DataFrame:
    """Ingest the source's unprocessed files, stop the stream, and return the bronze table.

    The stream only discovers files. Each micro-batch loads them through the batch ingestion path,
    with the same schema and target table. A corrected file must have a new name to be ingested.
    """
    landing_dir = Files(lake.spark, str(landing_dir)).qualified(str(landing_dir))

    def ingest_batch(batch_df: DataFrame, _: int) -> None:
        # The glob can also match a subdirectory named like a data file; ignore its contents.
        paths = [
            path
            for (path,) in batch_df.collect()
            if path.rpartition("/")[0] == landing_dir
        ]
        ingest_files(lake, {source: paths})

    reader = lake.spark.readStream.format("binaryFile").options(**FILE_STREAM_OPTIONS)
    stream_df = reader.schema(_FILE_SCHEMA).load(
        f"{escape_glob(landing_dir)}/{pattern or source.file_pattern}"
    )
    run_available_now(
        stream_df.select("path"),
        lake.checkpoint_folder(f"{source.name}_files"),
        ingest_batch,
    )
    return bronze_table(lake, source).publish()


def bronze_incremental_ingest(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None, waves: int = 2
) -> DataFrame:
    """Replay the orders files into a watched directory, restarting the stream after each wave.

    Returns the bronze row count and distinct order count for each file.
    """
    lake = lake or Lakehouse.scratch(spark)
    for landing_dir in replay_files(lake, data_dir, [ORDERS], waves):
        orders_df = ingest_new_files(lake, landing_dir, ORDERS).filter(
            "record_no IS NULL"
        )
    return orders_df.groupBy(col(SOURCE_FILE).alias("source_file")).agg(
        count("*").alias("row_count"), count_distinct("order_id").alias("order_count")
    )
