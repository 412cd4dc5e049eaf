"""Parquet tables with atomic commits and idempotent batch writes.

Plain Parquet has no MERGE, and overwriting a folder deletes its contents first. Each write
therefore goes to a new numbered partition (a commit), which becomes visible once its marker file
exists. An interrupted write leaves the previous snapshot readable, and batches that are already
committed are skipped. Each table supports only one writer at a time.
"""

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from itertools import takewhile
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, when
from pyspark.sql.types import BooleanType, StructType, TimestampType

from orderlake.functions.dates import to_month_key, utc_date
from orderlake.operators.deduplicate import get_latest_per_group
from orderlake.operators.joins import (
    semi_join,
    prefiltered_semi_join,
    disable_broadcast,
)
from orderlake.storage.catalog import (
    COMMIT,
    MONTH,
    drop_name,
    register_partitioned_table,
    register_folder_table,
    register_view,
)
from orderlake.storage.files import Files, base_name, escape_glob, read_folders

Batch = int | str

# Month keys as returned by `to_month_key`, or None for all months.
Months = Sequence[int] | None

DELETED = "_deleted"
COMMIT_MARKER = "_committed.json"
MERGES_BETWEEN_COMPACTIONS = 32

# IDs account for most of a table's size, and the default Snappy codec cannot compress random hex.
COMPRESSION = "zstd"

# The partition for delete markers and rows with a null date. Month filters always include it.
NO_MONTH = 0

# Tables above this size are prefiltered before they are shuffled for a join with a batch.
LARGE_TABLE_BYTES = 16 * 2**20

# Commit kinds: full overwrite, incremental batch and compaction.
FULL, PART, COPY = "full", "part", "copy"


@dataclass(frozen=True)
class Commit:
    """A completed write, stored in a folder named `_commit=number-kind-token-batch`."""

    folder: str
    number: int
    kind: str
    batch: str

    @classmethod
    def in_folder(cls, folder: str) -> "Commit":
        number, kind, _, batch = base_name(folder).partition("=")[2].split("-", 3)
        return cls(folder, int(number), kind, batch)


class Table:
    """A table that supports full overwrites and idempotent batch appends.

    Pass `schema` to read the table as empty before its first write, and `month_of` to partition it
    by the UTC month of that column. If the stored schema or layout differs, `fits` is False and
    the table can only be overwritten.
    """

    keys: Sequence[str] = ()
    version: str | None = None

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        folder: str,
        schema: StructType | None = None,
        month_of: str | None = None,
    ):
        self.spark = spark
        self.name = name
        self.folder = folder
        self.month_of = month_of
        self._files = Files(spark, folder)
        self._size = cache(self._files.size)
        self.commits, metadata = _read_table_metadata(self._files, folder)
        self.schema, self.fits = schema, True
        if metadata:
            stored_schema = StructType.fromJson(metadata.pop("schema"))
            schema_matches = not schema or _column_types(schema) == _column_types(
                stored_schema
            )
            self.schema = schema or stored_schema
            self.fits = schema_matches and metadata == self._layout()

    def has(self, batch: Batch) -> bool:
        """Return whether the batch has been committed to this table."""
        return str(batch) in self.batches()

    def batches(self) -> list[str]:
        """Return the committed batch IDs, oldest first."""
        return [commit.batch for commit in self.commits if commit.batch]

    def lacks(self, batch_column: str) -> Column:
        """Return a predicate for rows whose batch number in `batch_column` is not yet committed."""
        batch_numbers = [
            int(batch) for batch in self.batches() if re.fullmatch(r"-?\d+", batch)
        ]
        return ~col(batch_column).isin(batch_numbers)

    def last_batch(self, before: Batch | None = None) -> str:
        """Return the batch ID of the latest non-compaction commit, or "" if there is no such ID.

        With `before`, only commits preceding that batch are considered.
        """
        data_commits = [
            commit for commit in self._commits_before(before) if commit.kind != COPY
        ]
        return data_commits[-1].batch if data_commits else ""

    def read(self, before: Batch | None = None, months: Months = None) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding the batch `before`.

        `months` prunes other partitions, so updates that moved a key to another month are missed.
        """
        commits = self._live_commits(before)
        return self._winning_rows(self._scan(commits, months), commits)

    def find(
        self,
        keys_df: DataFrame,
        before: Batch | None = None,
        months: Months = None,
        repeats: bool = True,
    ) -> DataFrame:
        """Return the rows matching the keys in `keys_df`, shuffling few non-matching rows.

        Pass the `months` containing those rows, if known, to skip the partition lookup.
        Set `repeats=False` if `keys_df` has no duplicates to avoid a shuffle.
        """
        commits = self._live_commits(before)
        keys = keys_df.columns
        df = self._scan(
            commits, self.months_with(keys_df, before) if months is None else months
        )
        if self._is_large(commits):
            return self._winning_rows(
                prefiltered_semi_join(df, keys_df, keys, repeats), commits
            )
        matched_df = semi_join(df, disable_broadcast(keys_df), keys, repeats=repeats)
        return self._winning_rows(matched_df, commits)

    def months_with(self, keys_df: DataFrame, before: Batch | None = None) -> Months:
        """Return the month partitions containing any of the keys, scanning only the key columns.

        Returns None (all months) if the table is small or not partitioned by month.
        """
        commits = self._live_commits(before)
        if not self.month_of or not self._is_large(commits):
            return None
        df = (
            prefiltered_semi_join(self._scan(commits), keys_df, keys_df.columns)
            .select(MONTH)
            .distinct()
        )
        return sorted(month for (month,) in df.collect())

    def read_batch(self, *batches: Batch) -> DataFrame:
        """Read the rows written by the given batches."""
        ids = set(map(str, batches))
        return self._visible(
            self._scan([commit for commit in self.commits if commit.batch in ids])
        )

    def replace(self, rows: DataFrame, batch: Batch = "") -> None:
        """Overwrite the table with `rows`, unless `batch` is given and already committed."""
        if not self.has(batch):
            self._write(rows, FULL, batch)

    def append(self, rows: DataFrame, batch: Batch) -> None:
        """Append the rows of a batch, unless that batch is already committed."""
        if not self.has(batch):
            self._require_same_columns(rows.schema)
            self._write(rows, PART, batch)

    def adopt(
        self,
        staged_folder: str | None,
        schema: StructType,
        batch: Batch,
        kind: str = PART,
    ) -> None:
        """Commit a folder staged by `write_parts` as an incremental batch or a full overwrite.

        `staged_folder` is None if the partition had no rows.
        """
        if self.has(batch):
            return
        if kind == PART:
            self._require_same_columns(schema)
        folder = self._next_folder(kind, batch)
        if staged_folder is None:
            self._files.make_folder(folder)
        else:
            self._files.move(staged_folder, folder)
        self._commit(folder, schema)

    def month(self, rows: DataFrame) -> Column:
        """Return the month partition expression for `rows`. Requires `month_of` to be set."""
        is_timestamp = isinstance(rows.schema[self.month_of].dataType, TimestampType)
        month = to_month_key(
            utc_date(self.month_of) if is_timestamp else col(self.month_of)
        )
        not_deleted = ~col(DELETED) if DELETED in rows.columns else lit(True)
        return coalesce(when(not_deleted, month), lit(NO_MONTH))

    def publish(self) -> DataFrame:
        """Register the current snapshot in the catalog and return it.

        A snapshot spanning multiple commits is registered as a view over the table `NAME_commits`.
        """
        commits = self._live_commits()
        commits_table = f"{self.name}_commits"
        if self._is_plain_folder(commits):
            register_folder_table(self.spark, self.name, commits[0].folder, self.schema)
            if len(self.commits) > 1:
                drop_name(self.spark, commits_table)
        elif commits:
            folders = [commit.folder for commit in commits]
            register_partitioned_table(
                self.spark,
                commits_table,
                folders,
                self._file_schema(),
                bool(self.month_of),
            )
            register_view(self.spark, self.name, self._view_query(commits_table))
        return self.read()

    def superseded_folders(self) -> list[str]:
        """List commit folders whose Parquet files are obsolete, for a retention job to expire."""
        live_commits = set(self._live_commits())
        return [commit.folder for commit in self.commits if commit not in live_commits]

    def _layout(self) -> dict:
        return {
            "keys": list(self.keys),
            "version": self.version,
            "month_of": self.month_of,
        }

    def _is_large(self, commits: Sequence[Commit]) -> bool:
        return self._bytes(commits) > LARGE_TABLE_BYTES

    def _bytes(self, commits: Sequence[Commit]) -> int:
        return sum(self._size(commit.folder) for commit in commits)

    def _is_plain_folder(self, live_commits: Sequence[Commit]) -> bool:
        return len(live_commits) == 1

    def _winning_rows(self, df: DataFrame, live_commits: Sequence[Commit]) -> DataFrame:
        return self._visible(df)

    def _visible(self, df: DataFrame) -> DataFrame:
        return df.drop(COMMIT, MONTH)

    def _view_query(self, commits_table: str) -> str:
        return f"SELECT {_quote_identifiers(self.schema.names)} FROM {commits_table}"

    def _commits_before(self, batch: Batch | None) -> list[Commit]:
        return list(
            takewhile(lambda c: batch is None or c.batch != str(batch), self.commits)
        )

    def _live_commits(self, before: Batch | None = None) -> list[Commit]:
        commits = self._commits_before(before)
        base_index = max(
            (i for i, commit in enumerate(commits) if commit.kind != PART), default=0
        )
        return commits[base_index:]

    def _file_schema(self) -> StructType:
        if self.schema is None:
            raise FileNotFoundError(f"{self.name} has not been written yet")
        return StructType([*self.schema])

    def _scan(self, commits: Sequence[Commit], months: Months = None) -> DataFrame:
        self._require_fit()
        schema = self._file_schema().add(COMMIT, "string")
        if self.month_of:
            schema.add(MONTH, "integer")
        folders = [commit.folder for commit in commits]
        df = read_folders(self.spark, folders, schema, basePath=self.folder)
        return df if months is None else df.filter(col(MONTH).isin(NO_MONTH, *months))

    def _require_fit(self) -> None:
        if not self.fits:
            raise ValueError(
                f"{self.name} was last written in another way by another job"
            )

    def _require_same_columns(self, schema: StructType) -> None:
        self._require_fit()
        if self.commits and _column_types(schema) != _column_types(self.schema):
            raise ValueError(
                f"{self.name} holds {self.schema.simpleString()}, not {schema.simpleString()}"
            )

    def _next_folder(self, kind: str, batch: Batch) -> str:
        if not re.fullmatch(r"[\w.-]*", str(batch), re.ASCII):
            raise ValueError(
                f"A batch id has only letters, digits, '_', '.' and '-': {batch!r}"
            )
        number = self.commits[-1].number + 1 if self.commits else 1
        return f"{self.folder}/{COMMIT}={number:08d}-{kind}-{uuid4().hex[:8]}-{batch}"

    def _write(self, rows: DataFrame, kind: str, batch: Batch) -> None:
        folder = self._next_folder(kind, batch)
        if self.month_of:
            with_month_df = rows.withColumn(MONTH, self.month(rows))
            writer = repartition_and_sort(
                with_month_df, [MONTH], self.keys
            ).write.partitionBy(MONTH)
        else:
            writer = rows.write
        writer.parquet(folder, compression=COMPRESSION)
        self._commit(folder, rows.schema)

    def _commit(self, folder: str, schema: StructType) -> None:
        self.schema = StructType(
            [field for field in schema.toNullable() if field.name != DELETED]
        )
        metadata = {"schema": self.schema.jsonValue(), **self._layout()}
        self._files.write_text(f"{folder}/{COMMIT_MARKER}", json.dumps(metadata))
        self.commits.append(Commit.in_folder(folder))
        self.fits = True


class KeyedTable(Table):
    """A merge-on-read table with one row per key that supports upserts and deletes.

    A merge writes only its own batch, so its cost is independent of table size. Reads deduplicate
    by key, keeping the last row written or, if `version` is given as a SQL expression, the row
    with the highest version regardless of batch order. Compaction runs once enough merges have
    accumulated and their total size reaches that of the base commit, so its amortized cost is
    also proportional to the size of the batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        folder: str,
        keys: Sequence[str],
        version: str | None = None,
        schema: StructType | None = None,
        month_of: str | None = None,
    ):
        self.keys = list(keys)
        self.version = version
        super().__init__(spark, name, folder, schema, month_of)

    def replace(self, rows: DataFrame, batch: Batch = "") -> None:
        super().replace(rows.withColumn(DELETED, lit(False)), batch)

    def merge(
        self, rows: DataFrame, batch: Batch, delete_where: Column | None = None
    ) -> None:
        """Upsert a batch with one row per key, deleting the keys of rows matching `delete_where`.

        The condition may reference columns outside the table schema, which are not stored.
        """
        if self.version and delete_where is not None:
            raise ValueError(
                "A versioned table must keep deleted keys, as tombstone rows"
            )
        deleted = lit(False) if delete_where is None else delete_where.eqNullSafe(True)
        self.append(
            rows.select(*(self.schema or rows.schema).names, deleted.alias(DELETED)),
            batch,
        )

    def compact(self) -> None:
        """Rewrite the table as a single commit that can be read without a shuffle."""
        self._write(self.read().withColumn(DELETED, lit(False)), COPY, "")

    def _commit(self, folder: str, schema: StructType) -> None:
        super()._commit(folder, schema)
        base, *merges = self._live_commits()
        if len(merges) >= MERGES_BETWEEN_COMPACTIONS and self._bytes(
            merges
        ) >= self._bytes([base]):
            self.compact()

    def _file_schema(self) -> StructType:
        return super()._file_schema().add(DELETED, BooleanType())

    def _is_plain_folder(self, live_commits: Sequence[Commit]) -> bool:
        return len(live_commits) == 1 and live_commits[0].kind != PART

    def _winning_rows(self, df: DataFrame, live_commits: Sequence[Commit]) -> DataFrame:
        if len(live_commits) > 1:
            # Wrap the version in a struct so that a null sorts lowest instead of being ignored.
            order_by = (
                f"struct({self.version})" if self.version else f"int(left({COMMIT}, 8))"
            )
            df = get_latest_per_group(df, self.keys, expr(order_by))
        return self._visible(df)

    def _visible(self, df: DataFrame) -> DataFrame:
        return df.filter(~col(DELETED)).drop(DELETED, COMMIT, MONTH)

    def _view_query(self, commits_table: str) -> str:
        window = f"PARTITION BY {_quote_identifiers(self.keys)} ORDER BY {self.version or COMMIT} DESC"
        return f"""
            SELECT {_quote_identifiers(self.schema.names)}
            FROM (SELECT *, row_number() OVER ({window}) AS _place FROM {commits_table})
            WHERE _place = 1 AND NOT {DELETED}"""


def open_table(spark: SparkSession, name: str, folder: str) -> Table:
    """Open the table in `folder` using the layout recorded by its latest commit."""
    _, metadata = _read_table_metadata(Files(spark, folder), folder)
    if metadata.get("keys"):
        layout = {
            option: metadata[option] for option in ("keys", "version", "month_of")
        }
        return KeyedTable(spark, name, folder, **layout)
    return Table(spark, name, folder, month_of=metadata.get("month_of"))


def repartition_and_sort(
    rows: DataFrame, partition_by: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Rebalance rows so that each partition is written as evenly sized files sorted by key."""
    return rows.hint("rebalance", *partition_by).sortWithinPartitions(
        *partition_by, *keys
    )


def _read_table_metadata(files: Files, folder: str) -> tuple[list[Commit], dict]:
    """Return a table's commits and the metadata stored in the latest commit marker."""
    markers = files.files_matching(f"{escape_glob(folder)}/*/{COMMIT_MARKER}")
    commits = [Commit.in_folder(marker.rpartition("/")[0]) for marker in markers]
    return commits, json.loads(files.read_text(markers[-1])) if markers else {}


def _column_types(schema: StructType) -> dict[str, str]:
    return {
        field.name: field.dataType.simpleString()
        for field in schema
        if field.name != DELETED
    }


def _quote_identifiers(names: Sequence[str]) -> str:
    return ", ".join(f"`{name}`" for name in names)
