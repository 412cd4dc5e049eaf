"""Write a table and a filtered subset of it in a single pass over each batch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, lit, when

from orderlake.storage.lakehouse import Lakehouse
from orderlake.storage.tables import Batch, Table

_IS_COPY = "_is_copy"


class TableWithSubset(Table):
    """A table that also writes the rows matching `condition` to the `subset` table.

    Both tables have the same schema, with no keys or month partitioning. The subset is committed
    second, so an interrupted write may leave it without the last batch. Use `read_batch` to
    backfill it.
    """

    def __init__(
        self, lake: Lakehouse, layer: str, name: str, subset: Table, condition: Column
    ):
        base_table = lake.table(layer, name)
        super().__init__(lake.spark, base_table.name, base_table.folder, subset.schema)
        self.lake = lake
        self.subset = subset
        self.condition = condition

    def _write(self, df: DataFrame, kind: str, batch: Batch) -> None:
        copy_flags = when(self.condition, lit([False, True])).otherwise(lit([False]))
        folders = self.lake.write_parts(
            df.withColumn(_IS_COPY, explode(copy_flags)), _IS_COPY
        )
        self.adopt(folders.get("false"), df.schema, batch, kind)
        self.subset.adopt(folders.get("true"), df.schema, batch, kind)
