"""Register Parquet folders in the Spark catalog.

Only external tables and views are created or dropped, so data files are never modified.
"""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.catalog import Table as CatalogEntry
from pyspark.sql.types import StructType

from orderlake.storage.files import Files

# The partition columns in a table's folder.
COMMIT, MONTH = "_commit", "_month"


def register_folder_table(
    spark: SparkSession, name: str, folder: str, schema: StructType
) -> None:
    """Register a folder as an external table, updating it in place if the schema is unchanged."""
    entry = _find_table(spark, name)
    if entry and entry.tableType == "EXTERNAL" and spark.table(name).schema == schema:
        spark.sql(f"ALTER TABLE {name} SET LOCATION :folder", args={"folder": folder})
    else:
        drop_name(spark, name)
        spark.catalog.createTable(
            name, folder, "parquet", schema, recursiveFileLookup="true"
        )


def register_partitioned_table(
    spark: SparkSession,
    name: str,
    folders: Sequence[str],
    schema: StructType,
    by_month: bool,
) -> None:
    """Register an external table partitioned by commit folder and, optionally, by month.

    If the first folder is unchanged, new partitions are added without dropping the table.
    """
    comment = f"The writes since {folders[0]}"
    partition_cols = [f"{COMMIT} STRING", f"{MONTH} INT"][: 1 + by_month]
    entry = _find_table(spark, name)
    if entry is None or entry.description != comment:
        drop_name(spark, name)
        spark.sql(
            f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet "
            f"PARTITIONED BY ({', '.join(partition_cols)}) LOCATION :location COMMENT :comment",
            args={"location": folders[0], "comment": comment},
        )
    if by_month:
        fs = Files(spark, folders[0])
        folders = [
            month_folder for folder in folders for month_folder in fs.subfolders(folder)
        ]
    partition_clauses = []
    for i, folder in enumerate(folders):
        partition_spec = [
            "{}='{}'".format(*part.split("="))
            for part in folder.split("/")[-len(partition_cols) :]
        ]
        partition_clauses.append(
            f"PARTITION ({', '.join(partition_spec)}) LOCATION :at{i}"
        )
    if partition_clauses:
        locations = {f"at{i}": folder for i, folder in enumerate(folders)}
        spark.sql(
            f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(partition_clauses)}",
            args=locations,
        )


def register_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or replace a view, first dropping any external table with the same name."""
    entry = _find_table(spark, name)
    if entry is not None and entry.tableType != "VIEW":
        drop_name(spark, name)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")


def drop_name(spark: SparkSession, name: str) -> None:
    """Remove a name from the catalog, if it is there. Dropping a managed table is refused."""
    entry = _find_table(spark, name)
    if entry is None:
        return
    if entry.tableType == "MANAGED":
        raise ValueError(f"{name} is taken by a managed table, which is left alone")
    spark.sql(f"DROP {'VIEW' if entry.tableType == 'VIEW' else 'TABLE'} {name}")


def _find_table(spark: SparkSession, name: str) -> CatalogEntry | None:
    return spark.catalog.getTable(name) if spark.catalog.tableExists(name) else None
