"""Column-level lineage queries on the graph stored by `build_all_tables`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from orderlake.operators.joins import lookup_join, union_by_name
from orderlake.plans.all_tables import LINEAGE_TABLE, build_all_tables
from orderlake.storage.lakehouse import GOLD, Lakehouse
from orderlake.storage.lineage import TARGET_COLUMNS


def get_downstream_columns(graph: DataFrame, table: str, column: str) -> DataFrame:
    """Return the lineage rows for all columns downstream of the given column."""
    return graph.filter(
        (col("source_table") == table) & (col("source_column") == column)
    )


def get_upstream_columns(graph: DataFrame, table: str, column: str) -> DataFrame:
    """Return the lineage rows for all columns upstream of the given column."""
    return graph.filter(
        (col("target_table") == table) & (col("target_column") == column)
    )


def lineage_column_graph(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """List each bronze or silver column with its downstream columns across all marts.

    The downstream non-null count shows how much data a change would affect. The tables are built
    first only if the lakehouse has no lineage yet.
    """
    lake = lake or Lakehouse.scratch(spark)
    if not lake.stored_table(GOLD, LINEAGE_TABLE).commits:
        build_all_tables(lake, data_dir)
    graph = lake.read(GOLD, LINEAGE_TABLE)
    tables = sorted(
        name for (name,) in graph.select("target_table").distinct().collect()
    )
    non_null_counts = union_by_name(
        _count_non_nulls(lake.read(*name.split(".")), name) for name in tables
    )
    return lookup_join(graph, non_null_counts, TARGET_COLUMNS)


def _count_non_nulls(df: DataFrame, table_name: str) -> DataFrame:
    counts = df.agg(*[count(column).alias(column) for column in df.columns])
    column_counts = counts.unpivot(
        [], df.columns, "target_column", "target_filled_rows"
    )
    return column_counts.withColumn("target_table", lit(table_name))
