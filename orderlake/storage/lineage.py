"""Column-level lineage, derived from the query plan of each write so that it cannot go stale.

This relies on Spark's column pruning: the source columns that Spark would scan to produce a
single output column are exactly that column's dependencies.
"""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from orderlake.operators.joins import union_by_name
from orderlake.operators.rules import FAILED_RULES, IS_VALID, ValidationResult
from orderlake.sources.schemas import TEXT, columns
from orderlake.storage.lakehouse import BRONZE, SILVER, Lakehouse
from orderlake.storage.scratch import ON_MATERIALIZE, materialize

SOURCE_COLUMNS = ["source_table", "source_column"]
TARGET_COLUMNS = ["target_table", "target_column"]
EDGE_SCHEMA = columns(**dict.fromkeys([*SOURCE_COLUMNS, *TARGET_COLUMNS, "role"], TEXT))

# A column used to group, join, sort or filter rows affects every output column (indirect lineage).
# Any other column affects only the values derived from it (direct lineage).
SHAPES_ROWS, FEEDS_VALUES = "rows", "values"

# Maps each output column to its source (table, column) pairs. The None key holds indirect sources.
Inputs = dict[str | None, set[tuple[str, str]]]


class LineageTrackingLakehouse(Lakehouse):
    """A lakehouse wrapper that records each write's lineage in `edges` as `EDGE_SCHEMA` rows."""

    def __init__(self, lake: Lakehouse):
        vars(self).update(vars(lake))
        self.edges: list[tuple[str, ...]] = []
        self._intermediates: dict[str, Inputs] = {}

    def write(
        self, layer: str, name: str, rows: DataFrame, keys: Sequence[str] = ()
    ) -> DataFrame:
        self._note(f"{layer}.{name}", rows)
        return super().write(layer, name, rows, keys)

    def write_validated(self, name: str, validated_df: DataFrame) -> ValidationResult:
        self._note(
            f"{SILVER}.{name}",
            validated_df.filter(IS_VALID).drop(IS_VALID, FAILED_RULES),
        )
        return super().write_validated(name, validated_df)

    @contextmanager
    def seeing_through_scratch(self) -> Iterator[None]:
        """Trace lineage through the results that this thread materializes within the context."""

        def record_intermediate(folder: str, rows: DataFrame) -> None:
            self._intermediates[folder.rpartition("/")[2]] = self._inputs(rows)

        token = ON_MATERIALIZE.set(record_intermediate)
        try:
            yield
        finally:
            ON_MATERIALIZE.reset(token)

    def _note(self, target_table: str, rows: DataFrame) -> None:
        inputs = self._inputs(rows)
        self.edges += [
            (
                *source,
                target_table,
                column,
                SHAPES_ROWS if source in inputs[None] else FEEDS_VALUES,
            )
            for column in rows.columns
            for source in sorted(inputs[column] | inputs[None])
        ]

    def _inputs(self, rows: DataFrame) -> Inputs:
        outputs = {None: lit(1), **{name: name for name in rows.columns}}
        return {
            name: self._columns_read(rows.select(output))
            for name, output in outputs.items()
        }

    def _columns_read(self, rows: DataFrame) -> set[tuple[str, str]]:
        sources = set()
        for location, names in _parse_file_scans(rows):
            if upstream_inputs := self._intermediates.get(location.rpartition("/")[2]):
                sources.update(*(upstream_inputs[name] for name in (None, *names)))
            else:
                sources.update(
                    (self._table_at(location), name) for name in names if name[0] != "_"
                )
        return sources

    def _table_at(self, location: str) -> str:
        if table_match := re.match(
            rf"{re.escape(self.root)}/{self.prefix}_(\w+)/(\w+)", location
        ):
            return ".".join(table_match.groups())
        raw_match = re.search(r"/(raw_\w+)\.parquet\Z", location)
        return f"{BRONZE}.{raw_match[1]}" if raw_match else location


def compute_transitive_closure(edges: DataFrame) -> DataFrame:
    """Return every pair of columns connected by a path, with the shortest path length as `hops`.

    The `role` is "rows" if any edge on any path between the two columns has that role.
    """
    next_edges = edges.toDF(*TARGET_COLUMNS, "next_table", "next_column", "next_role")
    role = when(col("role") == SHAPES_ROWS, SHAPES_ROWS).otherwise(col("next_role"))
    paths_by_hops = [edges]
    while not paths_by_hops[-1].isEmpty():
        joined = paths_by_hops[-1].join(next_edges, TARGET_COLUMNS)
        paths = joined.select(*SOURCE_COLUMNS, "next_table", "next_column", role).toDF(
            *edges.columns
        )
        paths_by_hops.append(
            materialize(paths.subtract(union_by_name(paths_by_hops)), "lineage")
        )
    return (
        union_by_name(
            df.withColumn("hops", lit(hops)) for hops, df in enumerate(paths_by_hops, 1)
        )
        .groupBy(*SOURCE_COLUMNS, *TARGET_COLUMNS)
        .agg(F.min("role").alias("role"), F.min("hops").alias("hops"))
    )


def _parse_file_scans(rows: DataFrame) -> Iterator[tuple[str, list[str]]]:
    """Yield the location and columns of each file scan in the physical plan.

    Uses the JVM plan because PySpark exposes plans only as text.
    """
    leaves = rows._jdf.queryExecution().sparkPlan().collectLeaves()
    for scan in (leaves.apply(i) for i in range(leaves.size())):
        if scan.getClass().getSimpleName() == "FileSourceScanExec":
            location = scan.relation().location().rootPaths().head().toString()
            yield location, list(scan.requiredSchema().fieldNames())
