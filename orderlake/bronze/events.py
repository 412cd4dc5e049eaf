"""Ingest the shop's JSON Lines event log into the bronze web events and returns tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit
from pyspark.sql.types import StructType

from orderlake.bronze.ingest import RAW_RECORD
from orderlake.bronze.metadata import BATCH_ID, INGESTED_AT
from orderlake.functions.dates import utc_date
from orderlake.functions.text import lower_code
from orderlake.operators.joins import union_by_name
from orderlake.sources.landing import JSON_OPTIONS, SOURCE_FILE, source_file
from orderlake.sources.raw import read_raw
from orderlake.sources.schemas import TEXT, TIME, WEB_EVENTS, columns
from orderlake.storage.files import escape_glob
from orderlake.storage.lakehouse import BRONZE, Lakehouse
from orderlake.storage.subsets import TableWithSubset
from orderlake.streaming.replay import replay_table
from orderlake.streaming.runner import FILE_STREAM_OPTIONS, run_available_now

EVENTS, RETURNS = "web_events", "returns"

_LINE_SCHEMA = StructType([*WEB_EVENTS.schema]).add(RAW_RECORD, TEXT)
_METADATA_SCHEMA = columns(**{SOURCE_FILE: TEXT, BATCH_ID: TEXT, INGESTED_AT: TIME})
_TABLE_SCHEMA = StructType([*_LINE_SCHEMA, *_METADATA_SCHEMA])


def ingest_event_files(lake: Lakehouse, landing_dir: str) -> dict[str, DataFrame]:
    """Ingest the unprocessed files under `landing_dir` and return both bronze tables.

    Every line is written to `web_events`, with its raw text if it does not match the schema.
    Return requests are also written to `returns`. Records are not cleaned or deduplicated.
    """
    is_return_request = lower_code("event_type") == "return_request"
    returns = lake.table(BRONZE, RETURNS, _TABLE_SCHEMA)
    events = TableWithSubset(lake, BRONZE, EVENTS, returns, is_return_request)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A task sorts its rows by table unless the writer limit exceeds the two files it needs.
        # The setting only affects the stream's cloned session.
        batch_df.sparkSession.conf.set("spark.sql.maxConcurrentOutputFileWriters", 3)
        metadata_cols = {BATCH_ID: lit(str(batch_id)), INGESTED_AT: current_timestamp()}
        events.append(batch_df.withColumns(metadata_cols), batch_id)
        # No-op unless a previous run was interrupted between the two table commits.
        returns.append(events.read_batch(batch_id).filter(is_return_request), batch_id)

    reader = lake.spark.readStream.schema(_LINE_SCHEMA).options(
        **JSON_OPTIONS, **FILE_STREAM_OPTIONS
    )
    stream_df = reader.json(
        escape_glob(str(landing_dir)), columnNameOfCorruptRecord=RAW_RECORD
    )
    run_available_now(
        stream_df.select("*", source_file()),
        lake.checkpoint_folder("event_files"),
        write_batch,
    )
    return {EVENTS: events.publish(), RETURNS: returns.publish()}


def read_event_records(
    lake: Lakehouse, data_dir: str, table_name: str = EVENTS
) -> DataFrame:
    """Read a bronze event table, falling back to the raw event table if it has no commits."""
    table = lake.table(BRONZE, table_name)
    if table.commits:
        return table.read().select(*WEB_EVENTS.schema.names)
    return read_raw(lake.spark, data_dir, WEB_EVENTS)


def bronze_web_events_ingest(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None, waves: int = 2
) -> DataFrame:
    """Replay the event log into bronze as JSON Lines files, restarting the stream after each wave.

    Returns the rows of both tables, which feed the silver web events and returns jobs.
    """
    lake = lake or Lakehouse.scratch(spark)
    events_df = read_raw(spark, data_dir, WEB_EVENTS)
    for landing_dir in replay_table(
        lake, "event_files", events_df, "received_at", waves, as_json=True
    ):
        tables = ingest_event_files(lake, landing_dir)
    return union_by_name(
        df.select(
            lit(name).alias("table_name"),
            utc_date("received_at").alias("received_date"),
            col(SOURCE_FILE).alias("source_file"),
            *WEB_EVENTS.schema.names,
        )
        for name, df in tables.items()
    )
