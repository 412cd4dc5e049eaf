"""Readers for the raw Parquet tables, which hold every record as ingested, before cleaning."""

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators.joins import union_by_name
from orderlake.sources.schemas import Source
from orderlake.storage.files import read_folders


def raw_path(data_dir: str, source: Source) -> str:
    """Return the path to a source's raw table, which may be a Parquet file or folder."""
    return f"{data_dir}/{source.raw_table}.parquet"


def read_raw(spark: SparkSession, data_dir: str, source: Source) -> DataFrame:
    """Read a source's raw table with its declared schema."""
    return read_folders(spark, [raw_path(data_dir, source)], source.raw_schema)


def list_batch_numbers(*tables: DataFrame) -> list[int]:
    """Return the distinct batch numbers across all the tables, in ascending order."""
    batch_numbers = union_by_name(
        table.select("batch_no") for table in tables
    ).distinct()
    return sorted(row.batch_no for row in batch_numbers.collect())
