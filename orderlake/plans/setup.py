"""Create the layer schemas and verify read and write access to each."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from orderlake.concurrency import run_concurrently
from orderlake.operators.joins import union_by_name
from orderlake.sources.raw import read_raw
from orderlake.sources.schemas import TRANSLATIONS
from orderlake.storage.lakehouse import LAYER_COMMENTS, Lakehouse

PROBE_TABLE = "setup_probe"


def check_layers(lake: Lakehouse, probe_df: DataFrame) -> DataFrame:
    """Write a probe table to each layer, rerun schema creation, and report the catalog state."""
    spark = lake.spark
    schemas = {layer: lake.schema_name(layer) for layer in LAYER_COMMENTS}
    run_concurrently(
        spark, [partial(lake.write, layer, PROBE_TABLE, probe_df) for layer in schemas]
    )
    lake.create_schemas()
    return union_by_name(
        spark.table(f"{schema}.{PROBE_TABLE}").agg(
            lit(layer).alias("layer"),
            lit(schema).alias("schema_name"),
            lit(spark.catalog.getDatabase(schema).description).alias("schema_comment"),
            count("*").alias("row_count"),
        )
        for layer, schema in schemas.items()
    )


def layer_namespaces(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Create the three layer schemas and smoke-test each by writing and reading a small table.

    Run this against a new catalog or folder to catch missing permissions before a long load.
    """
    return check_layers(
        lake or Lakehouse.scratch(spark), read_raw(spark, data_dir, TRANSLATIONS)
    )
