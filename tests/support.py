"""Helpers for building small test datasets and comparing results."""

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderlake.jobs import Job, expected_sql
from orderlake.sources.archive import LINES_SCHEMA
from orderlake.sources.literal import literal_frame
from orderlake.sources.schemas import CSV_SOURCES, CUSTOMER_FEED, WEB_EVENTS, Source
from orderlake.storage.files import Files
from orderlake.storage.lakehouse import Lakehouse

Rows = Sequence[Mapping[str, object]]


def at(iso_timestamp: str) -> datetime:
    """Parse an ISO date or timestamp as a UTC datetime."""
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


def create_df(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a small DataFrame from rows and a DDL schema string."""
    return literal_frame(spark, rows, StructType.fromDDL(schema))


def write_records(path: Path, source: Source, rows: Rows) -> None:
    """Write raw records as Parquet. Timestamps and decimals may be strings; columns are optional."""
    schema = to_arrow_schema(source.raw_schema)

    def cast_value(name: str, value: object) -> object:
        if not isinstance(value, str) or schema.field(name).type == pa.string():
            return value
        return (
            at(value)
            if pa.types.is_timestamp(schema.field(name).type)
            else Decimal(value)
        )

    records = [
        {
            "record_no": record_no,
            "batch_no": 0,
            **{name: cast_value(name, row[name]) for name in row},
        }
        for record_no, row in enumerate(rows, start=1)
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_shop_dataset(
    folder: Path, landing: Mapping[str, str] | None = None, **tables: Rows
) -> str:
    """Write the landing file archive and all raw tables (empty unless passed by source name)."""
    for source in (*CSV_SOURCES, CUSTOMER_FEED, WEB_EVENTS):
        write_records(
            folder / f"{source.raw_table}.parquet", source, tables.pop(source.name, [])
        )
    assert not tables, f"unknown sources {list(tables)}"
    lines = [
        {"file_path": path, "line_no": line_no, "line_text": line}
        for path, text in (landing or {}).items()
        for line_no, line in enumerate(text.removesuffix("\n").split("\n"), start=1)
    ]
    archive = pa.Table.from_pylist(lines[::-1], to_arrow_schema(LINES_SCHEMA))
    pq.write_table(archive, folder / "landing_lines.parquet")
    return str(folder)


def write_files(folder: Path, files: Mapping[str, str]) -> str:
    """Write text files without newline translation and return the folder path."""
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


def query_duckdb(data_dir: str | Path, sql: str) -> pa.Table:
    """Run SQL in DuckDB over a directory's Parquet tables, each named after its file."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for file in Path(data_dir).glob("*_*.parquet"):
            connection.execute(f"CREATE VIEW {file.stem} AS SELECT * FROM '{file}'")
        return connection.sql(sql).to_arrow_table()


def query_expected_result(
    job: Job, data_dir: str | Path, part: str | None = None
) -> pa.Table:
    """Run a job's reference SQL against the tables in a directory."""
    return query_duckdb(data_dir, expected_sql(job, part))


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as sorted tuples, ordering nulls first and comparing float columns last."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    is_float = [pa.types.is_floating(field.type) for field in table.schema]
    column_order = sorted(range(table.num_columns), key=is_float.__getitem__)
    rows = zip(*[column.to_pylist() for column in table.columns], strict=True)
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in column_order]
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows match, ignoring row order and float rounding error."""
    assert actual.schema.names == expected.schema.names
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    mismatches = [
        (a, b)
        for a, b in zip(actual_rows, expected_rows, strict=False)
        if not all(map(_values_equal, a, b))
    ]
    assert (len(actual_rows), mismatches[:3]) == (len(expected_rows), [])


def assert_matches_reference_sql(
    result: DataFrame | pa.Table, job: Job, data_dir: str | Path
) -> None:
    """Assert that the result matches the output of the job's reference SQL on the same tables."""
    assert_same_rows(result, query_expected_result(job, data_dir))


def get_commit_history(lake: Lakehouse) -> dict:
    """Return the commits of every stored table, keyed by table name."""
    return {table.name: table.commits for table in lake.stored_tables()}


def get_final_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def counted_reads() -> Iterator[Counter[str]]:
    """Count how many DataFrame writes read each input file."""
    original_init = DataFrameWriter.__init__
    input_files = []
    read_counts = Counter()

    def record_inputs_and_init(writer: DataFrameWriter, df: DataFrame) -> None:
        input_files.extend(df.inputFiles())
        original_init(writer, df)

    with patch.object(DataFrameWriter, "__init__", record_inputs_and_init):
        yield read_counts
    read_counts.update(input_files)


@contextmanager
def stopped_at(table: str, batch: object = None) -> Iterator[None]:
    """Inject a failure after a table's files for a batch are written, but before the commit."""
    original_write_text = Files.write_text

    def fail_or_write(files: Files, path: str, text: str) -> None:
        _, table_name, commit_dir, _ = path.rsplit("/", 3)
        if table_name == table and (batch is None or commit_dir.endswith(f"-{batch}")):
            raise OSError("stopped by the test")
        original_write_text(files, path, text)

    with patch.object(Files, "write_text", fail_or_write):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def _values_equal(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b
