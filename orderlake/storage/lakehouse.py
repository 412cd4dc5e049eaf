"""Access to the bronze, silver and gold schemas and their tables."""

import re
from collections.abc import Mapping, Sequence
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderlake.concurrency import run_concurrently
from orderlake.operators.rules import FAILED_RULES, IS_VALID, ValidationResult
from orderlake.storage.files import Files, base_name, read_folders, write_parts
from orderlake.storage.scratch import new_scratch_folder
from orderlake.storage.tables import COMPRESSION, FULL, KeyedTable, Table, open_table

BRONZE, SILVER, GOLD = "bronze", "silver", "gold"

# The schema comment for each layer, in pipeline order.
LAYER_COMMENTS = {
    BRONZE: "Bronze layer - raw ingested data",
    SILVER: "Silver layer - cleaned, validated and enriched data",
    GOLD: "Gold layer - business-ready data marts",
}

DEFAULT_CATALOG = "spark_catalog"
DEFAULT_PREFIX = "ecommerce"


class Lakehouse:
    """Tables stored under `root` and addressed as `catalog.prefix_layer.table`.

    Any missing layer schemas are created on initialization.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        catalog: str = DEFAULT_CATALOG,
        prefix: str = DEFAULT_PREFIX,
    ):
        self.spark = spark
        self.root = Files(spark, str(root)).qualified(str(root))
        self.catalog = _validate_identifier(catalog)
        self.prefix = _validate_identifier(prefix)
        self.create_schemas()

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lakehouse":
        """Create an empty lakehouse in scratch space, the default destination for jobs."""
        return cls(
            spark,
            new_scratch_folder(spark, "lake"),
            prefix=f"scratch_{uuid4().hex[:12]}",
        )

    def create_schemas(self) -> None:
        """Create missing layer schemas with their comments, leaving existing ones unchanged."""
        for layer, comment in LAYER_COMMENTS.items():
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {self.schema_name(layer)} "
                "COMMENT :comment LOCATION :location",
                args={"comment": comment, "location": self._layer_folder(layer)},
            )

    def schema_name(self, layer: str) -> str:
        if layer not in LAYER_COMMENTS:
            raise ValueError(
                f"Unknown layer {layer!r}; choose from {', '.join(LAYER_COMMENTS)}"
            )
        return f"{self.catalog}.{self.prefix}_{layer}"

    def table(
        self,
        layer: str,
        name: str,
        schema: StructType | None = None,
        month_of: str | None = None,
    ) -> Table:
        """Return a table that supports overwrites and appends."""
        return Table(self.spark, *self._address(layer, name), schema, month_of)

    def keyed_table(
        self,
        layer: str,
        name: str,
        keys: Sequence[str],
        version: str | None = None,
        schema: StructType | None = None,
        month_of: str | None = None,
    ) -> KeyedTable:
        """Return a table that supports merging batches by key."""
        return KeyedTable(
            self.spark, *self._address(layer, name), keys, version, schema, month_of
        )

    def stored_table(self, layer: str, name: str) -> Table:
        """Open a `Table` or `KeyedTable`, depending on the stored metadata."""
        return open_table(self.spark, *self._address(layer, name))

    def read(self, layer: str, name: str) -> DataFrame:
        """Read the current snapshot of a keyed or unkeyed table."""
        return self.stored_table(layer, name).read()

    def read_validated(self, name: str) -> ValidationResult | None:
        """Read a silver table and its quarantine table, or return None if either has no commits."""
        tables = [
            self.stored_table(SILVER, table) for table in (name, quarantine_name(name))
        ]
        if not all(table.commits for table in tables):
            return None
        return ValidationResult(*(table.read() for table in tables))

    def write(
        self, layer: str, name: str, rows: DataFrame, keys: Sequence[str] = ()
    ) -> DataFrame:
        """Create or overwrite a table and read it back. Pass `keys` to allow later merges."""
        table = self.keyed_table(layer, name, keys) if keys else self.table(layer, name)
        table.replace(rows)
        return table.publish()

    def write_all(
        self, layer: str, tables: Mapping[str, DataFrame]
    ) -> dict[str, DataFrame]:
        """Write independent tables concurrently and return their stored contents by name."""
        write_tasks = [
            partial(self.write, layer, name, df) for name, df in tables.items()
        ]
        return dict(zip(tables, run_concurrently(self.spark, write_tasks), strict=True))

    def write_validated(self, name: str, validated_df: DataFrame) -> ValidationResult:
        """Overwrite a silver table with the valid rows and `NAME_quarantine` with the invalid rows.

        `validated_df` comes from `operators.rules.apply_rules` and is computed only once.
        """
        folders = self.write_parts(validated_df, IS_VALID)
        valid = self.table(SILVER, name)
        quarantine = self.table(SILVER, quarantine_name(name))
        valid.adopt(
            folders.get("true"),
            validated_df.drop(IS_VALID, FAILED_RULES).schema,
            "",
            FULL,
        )
        quarantine.adopt(
            folders.get("false"), validated_df.drop(IS_VALID).schema, "", FULL
        )
        return ValidationResult(valid.publish(), quarantine.publish())

    def write_parts(self, rows: DataFrame, *partition_columns: str) -> dict[str, str]:
        """Stage one folder per value of the first partition column for `Table.adopt` to commit."""
        return write_parts(
            rows, partition_columns, self.staging_folder(), compression=COMPRESSION
        )

    def write_batches(self, rows: DataFrame) -> dict[int, str]:
        """Stage one folder per `batch_no` in a single pass for `Table.adopt` to commit."""
        folders = self.write_parts(rows.withColumn("_part", rows["batch_no"]), "_part")
        return {int(batch_no): folder for batch_no, folder in folders.items()}

    def append_batches(self, table: Table, rows: DataFrame) -> None:
        """Append the batches not yet committed to `table`, in ascending `batch_no` order."""
        pending_df = rows.filter(table.lacks("batch_no"))
        for batch_no, folder in sorted(self.write_batches(pending_df).items()):
            table.adopt(folder, rows.schema, batch_no)

    def split_batches(self, rows: DataFrame, target: Table) -> dict[int, DataFrame]:
        """Split rows by ascending `batch_no` in one pass, skipping batches already in `target`."""
        folders = sorted(
            self.write_batches(rows.filter(target.lacks("batch_no"))).items()
        )
        return {
            batch: read_folders(self.spark, [folder], rows.schema)
            for batch, folder in folders
        }

    def staging_folder(self) -> str:
        """Return a unique staging path from which files can be renamed into the lakehouse."""
        return f"{self.root}/staging/{uuid4().hex}"

    def inbox_folder(self, stream_name: str) -> str:
        """Return a stream's source folder, where a replay delivers its input files."""
        return f"{self.root}/inbox/{self.prefix}_{_validate_identifier(stream_name)}"

    def checkpoint_folder(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, under the same root as its output tables."""
        return (
            f"{self.root}/checkpoints/{self.prefix}_{_validate_identifier(stream_name)}"
        )

    def stored_tables(self) -> list[Table]:
        """List all committed tables under the root, even those not registered in the catalog."""
        files = Files(self.spark, self.root)
        tables = (
            self.stored_table(layer, base_name(folder))
            for layer in LAYER_COMMENTS
            for folder in files.subfolders(self._layer_folder(layer))
        )
        return [table for table in tables if table.commits]

    def publish(self, *tables: Table) -> None:
        """Register the current snapshot of each table in the catalog."""
        run_concurrently(
            self.spark, [table.publish for table in tables if table.commits]
        )

    def publish_missing(self, *tables: Table) -> None:
        """Register any of the given tables (default: all) that are missing from the catalog.

        This is needed when the catalog has no persistent metastore.
        """
        exists = self.spark.catalog.tableExists
        self.publish(
            *[
                table
                for table in tables or self.stored_tables()
                if not exists(table.name)
            ]
        )

    def _layer_folder(self, layer: str) -> str:
        return f"{self.root}/{self.prefix}_{layer}"

    def _address(self, layer: str, name: str) -> tuple[str, str]:
        qualified_name = f"{self.schema_name(layer)}.{_validate_identifier(name)}"
        return qualified_name, f"{self._layer_folder(layer)}/{name}"


def quarantine_name(table_name: str) -> str:
    """Return the name of the quarantine table that holds a table's rejected rows."""
    return f"{table_name}_quarantine"


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
        raise ValueError(f"A name has only letters, digits and underscores: {name!r}")
    return name
