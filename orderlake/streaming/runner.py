"""Shared streaming helpers for reading file sources and running `availableNow` queries."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from orderlake.session import DEFAULT_SETTINGS, STATE_STORE_SETTING
from orderlake.sources.schemas import Source
from orderlake.storage.files import escape_glob

BatchWriter = Callable[[DataFrame, int], None]

SEEN_AT = "_seen_at"

FILE_STREAM_OPTIONS = {
    # By default, files over a week older than the newest one seen are skipped.
    "maxFileAge": "36500d",
    # Without this, a file name containing `[` or `*` causes its whole micro-batch to be read twice.
    "recursiveFileLookup": "true",
    # Split a backlog into several micro-batches, each of which is a checkpoint to resume from.
    "maxBytesPerTrigger": str(64 * 2**30),
}


def read_stream(spark: SparkSession, input_dir: str, source: Source) -> DataFrame:
    """Stream the source's records from Parquet files anywhere under `input_dir`."""
    reader = spark.readStream.schema(source.raw_schema).options(**FILE_STREAM_OPTIONS)
    return reader.parquet(escape_glob(str(input_dir)))


def run_available_now(
    stream: DataFrame, checkpoint_dir: str, write_batch: BatchWriter
) -> None:
    """Pass all data that has arrived since the last run to `write_batch`, then stop.

    After a failure, `write_batch` is retried with the same rows and batch id. Passing that id to
    each table write gives exactly-once semantics.
    """
    conf = stream.sparkSession.conf
    if conf.get(STATE_STORE_SETTING, None) is None:
        conf.set(STATE_STORE_SETTING, DEFAULT_SETTINGS[STATE_STORE_SETTING])
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_dir
    )
    writer.foreachBatch(write_batch).trigger(
        availableNow=True
    ).start().awaitTermination()


def with_cached_batch(write_batch: BatchWriter) -> BatchWriter:
    """Wrap a writer for a stateful stream, whose micro-batches must be fully evaluated only once.

    The batch is cached while `write_batch` runs, so it may be read many times or not at all.
    Empty micro-batches are skipped.
    """

    def wrapper(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            if batch_df.count():
                write_batch(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    return wrapper


def with_arrival_time(stream: DataFrame) -> DataFrame:
    """Add a column with the micro-batch start time, which is stable across restarts."""
    return stream.withColumn(SEEN_AT, current_timestamp())


def is_first_arrival() -> Column:
    """Return a streaming aggregate that is true if the group first appears in this micro-batch."""
    return F.min(SEEN_AT) == F.max(SEEN_AT)
