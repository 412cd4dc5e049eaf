"""Full load from a landing folder through bronze and silver to the daily sales mart."""

from pyspark.sql import DataFrame, SparkSession

from orderlake.bronze.ingest import Patterns, ingest_folder
from orderlake.plans.sales_load import SALES_SOURCES, SalesLoad
from orderlake.sources.archive import restore_landing
from orderlake.storage.lakehouse import Lakehouse


def full_load(
    lake: Lakehouse, landing_dir: str, patterns: Patterns = None
) -> DataFrame:
    """Ingest new customer, order and item files, then rebuild silver and gold.

    Bronze ingests each file once and the other tables are overwritten, so the load is safe to retry
    after a failure at any point. Returns the gold daily sales table.
    """
    ingest_folder(lake, landing_dir, SALES_SOURCES, patterns)
    return SalesLoad(lake).rebuild()


def medallion_full_load(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Build the daily sales table from the source CSV files, persisting every layer.

    This is the initial load of a lakehouse. Incremental loads continue from the tables it writes.
    """
    landing_dir = restore_landing(spark, data_dir, SALES_SOURCES)
    return full_load(lake or Lakehouse.scratch(spark), landing_dir)
