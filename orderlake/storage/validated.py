"""Incrementally load a silver table and its quarantine table, moving rows as validity changes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructType

from orderlake.operators.joins import union_by_name
from orderlake.operators.rules import FAILED_RULES, IS_VALID
from orderlake.storage.catalog import MONTH
from orderlake.storage.lakehouse import SILVER, Lakehouse, quarantine_name
from orderlake.storage.tables import (
    DELETED,
    FULL,
    NO_MONTH,
    PART,
    Batch,
    Months,
    repartition_and_sort,
)

# Surrogate key for quarantined records with a missing key; null for all other records.
UNKEYED = "unkeyed_record"

# Whether an existing record is in the valid table (true) or quarantine (false); null for new keys.
WAS_VALID = "_was_valid"

_SIDE = "_side"


class ValidatedTable:
    """Stores each key's current record as valid or quarantined, based on its latest validation.

    To load a batch, call `candidates`, validate the result with `operators.rules.apply_rules`,
    then call `merge`. `month_of` and `version` apply to the valid table, as in `KeyedTable`.
    """

    def __init__(
        self,
        lake: Lakehouse,
        name: str,
        keys: Sequence[str],
        schema: StructType,
        month_of: str | None = None,
        version: str | None = None,
    ):
        self.lake = lake
        self.keys = list(keys)
        self.valid = lake.keyed_table(SILVER, name, keys, version, schema, month_of)
        quarantine_schema = StructType([*schema]).add(UNKEYED, StringType())
        self.quarantine = lake.keyed_table(
            SILVER,
            quarantine_name(name),
            [*keys, UNKEYED],
            schema=quarantine_schema.add(FAILED_RULES, ArrayType(StringType())),
        )
        self.sides = (self.valid, self.quarantine)

    def stored(self, keys_df: DataFrame, batch: Batch, months: Months) -> DataFrame:
        """Look up existing records in both tables for `candidates`. `keys_df` must be distinct.

        Reads the snapshot preceding the batch, so retrying a partial merge finds the same records.
        """
        valid = self.valid.find(keys_df, batch, months, repeats=False)
        rejected = self.quarantine.find(keys_df, batch, repeats=False)
        return union_by_name(
            [
                valid.withColumn(WAS_VALID, lit(True)),
                rejected.withColumn(WAS_VALID, lit(False)),
            ]
        )

    def candidates(
        self, incoming: DataFrame, precedence: Column, *existing: DataFrame
    ) -> DataFrame:
        """Deduplicate incoming and existing records by key, keeping the highest precedence.

        Incoming records need an `UNKEYED` column so that those with a missing key stay distinct.
        """
        records = union_by_name(
            [incoming.withColumn(WAS_VALID, lit(None).cast("boolean")), *existing]
        )
        non_key_columns = set(incoming.columns) - set(self.keys)
        value_columns = [
            name for name in self.valid.schema.names if name in non_key_columns
        ]
        deduplicated_df = records.groupBy(*self.keys, UNKEYED).agg(
            max_by(struct(*value_columns), precedence).alias("record"),
            F.max(WAS_VALID).alias(WAS_VALID),
        )
        return deduplicated_df.select(*self.keys, "record.*", UNKEYED, WAS_VALID)

    def merge(self, validated_df: DataFrame, batch: Batch) -> None:
        """Upsert each validated candidate into the valid or quarantine table.

        A record whose validity changed is also deleted from its previous table.
        """
        self._write(validated_df, batch, PART)

    def replace(self, validated_df: DataFrame, batch: Batch) -> None:
        """Overwrite the valid and quarantine tables with the validated candidates."""
        self._write(validated_df, batch, FULL)

    def _write(self, validated_df: DataFrame, batch: Batch, kind: str) -> None:
        if all(table.has(batch) for table in self.sides):
            return
        is_valid = col(IS_VALID)
        targets = array_distinct(array(is_valid, coalesce(WAS_VALID, is_valid)))
        changes = validated_df.withColumn(_SIDE, explode(targets)).select(
            *self.quarantine.schema.names,
            (col(_SIDE) != is_valid).alias(DELETED),
            _SIDE,
        )
        if self.valid.month_of:
            month = when(col(_SIDE), self.valid.month(changes)).otherwise(NO_MONTH)
            sorted_df = repartition_and_sort(
                changes.withColumn(MONTH, month), [_SIDE, MONTH], self.keys
            )
            folders = self.lake.write_parts(sorted_df, _SIDE, MONTH)
            if "false" in folders:
                folders["false"] += f"/{MONTH}={NO_MONTH}"
        else:
            folders = self.lake.write_parts(changes, _SIDE)
        for table, target in ((self.valid, "true"), (self.quarantine, "false")):
            table.adopt(
                folders.get(target),
                changes.select(*table.schema.names).schema,
                batch,
                kind,
            )
