"""Restore a landing folder from the `landing_lines` archive table, which has one row per line."""

import math
import re
import shutil
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr
from pyspark.sql.types import ArrayType

from orderlake.concurrency import run_concurrently
from orderlake.operators.joins import lookup_join
from orderlake.session import get_shuffle_partitions
from orderlake.sources.literal import literal_frame
from orderlake.sources.schemas import BIGINT, TEXT, Source, columns
from orderlake.storage.files import (
    Files,
    arrow_uri,
    base_name,
    escape_glob,
    read_folders,
    write_parts,
)
from orderlake.storage.scratch import new_scratch_folder

LINES_SCHEMA = columns(file_path=TEXT, line_no=BIGINT, line_text=TEXT)

STRETCHES_PER_TASK = 4
MIN_STRETCH_LINES = 20_000


def restore_landing(
    spark: SparkSession,
    data_dir: str,
    sources: Sequence[Source] = (),
    workspace: str | None = None,
) -> str:
    """Restore the archived files, optionally filtered by source, and return the output folder."""
    lines = read_folders(spark, [f"{data_dir}/landing_lines.parquet"], LINES_SCHEMA)
    if sources:
        source_pattern = "|".join(re.escape(source.name) for source in sources)
        lines = lines.filter(col("file_path").rlike(rf"(\A|/)({source_pattern})-"))
    return restore_files(lines, workspace or new_scratch_folder(spark, "landing"))


def restore_files(lines: DataFrame, workspace: str) -> str:
    """Rebuild files in a new folder from (`file_path`, `line_no`, `line_text`) rows.

    Large files are sorted and written in parallel chunks, so only the byte-level concatenation
    runs in a single task. Each file is then renamed to its original name.
    """
    spark = lines.sparkSession
    fs = Files(spark, workspace)
    folder = f"{fs.qualified(workspace)}/files"
    fs.make_folder(folder)
    chunks_by_file = _write_chunks(lines, f"{workspace}/stretches")
    for file_path in chunks_by_file:
        if ".." in file_path.split("/"):
            raise ValueError(
                f"The archived path {file_path!r} leads out of the landing folder"
            )
        if ":" in file_path:
            raise ValueError(
                f"Hadoop cannot read a file with a colon in its name: {file_path}"
            )

    staged_paths = {file_path: parts[0] for file_path, parts in chunks_by_file.items()}
    if multipart_files := {
        file_path: parts
        for file_path, parts in chunks_by_file.items()
        if len(parts) > 1
    }:
        staged_paths |= _concatenate_chunks(
            spark, multipart_files, fs.qualified(workspace)
        )
    run_concurrently(
        spark,
        [
            partial(fs.move, staged_paths[name], f"{folder}/{name}")
            for name in staged_paths
        ],
    )
    return folder


def _compute_chunk_widths(lines: DataFrame, num_chunks: int) -> DataFrame:
    """Return each large file's `first` line number and its chunk `width` in line numbers.

    Chunks are allocated by each file's line count because line numbers may have gaps.
    """
    file_stats = lines.groupBy("file_path").agg(
        F.count("*").alias("lines"), F.min("line_no"), F.max("line_no")
    )
    large_files = file_stats.filter(col("lines") > MIN_STRETCH_LINES).collect()
    lines_per_chunk = max(
        sum(file.lines for file in large_files) // num_chunks, MIN_STRETCH_LINES
    )
    widths = [
        (file_path, first, (last - first) // math.ceil(count / lines_per_chunk) + 1)
        for file_path, count, first, last in large_files
    ]
    schema = columns(file_path=TEXT, first=BIGINT, width=BIGINT)
    return literal_frame(lines.sparkSession, widths, schema)


def _write_chunks(lines: DataFrame, folder: str) -> dict[str, list[str]]:
    """Write each chunk as a text file and return the ordered chunk paths for each `file_path`."""
    spark = lines.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    chunk_key = concat_ws(
        "/", "file_path", expr("coalesce((line_no - first) div width, 0)")
    )
    sorted_lines = (
        lookup_join(
            lines,
            _compute_chunk_widths(lines, STRETCHES_PER_TASK * num_partitions),
            ["file_path"],
        )
        .withColumn("stretch", chunk_key)
        .repartition(num_partitions, "stretch")
        .sortWithinPartitions("stretch", "line_no")
        .select("stretch", "line_text")
    )
    chunk_folders = write_parts(
        sorted_lines, ["stretch"], folder, "text", maxRecordsPerFile=0
    )
    fs = Files(spark, folder)
    chunks_by_file = defaultdict(list)
    for name in sorted(chunk_folders, key=lambda name: int(base_name(name))):
        part_files = fs.files_matching(f"{escape_glob(chunk_folders[name])}/part-*")
        chunks_by_file[name.rpartition("/")[0]] += part_files
    return chunks_by_file


def _concatenate_chunks(
    spark: SparkSession, chunks_by_file: Mapping[str, Sequence[str]], folder: str
) -> dict[str, str]:
    """Concatenate each file's chunks into a new file on the executors and return the new paths."""
    target_uri = arrow_uri(folder)

    # Self-contained, so that executors need PyArrow but not this package.
    def concatenate_parts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        fs, directory = FileSystem.from_uri(target_uri)
        for row in (row for batch in batches for row in batch.to_pylist()):
            # Use a unique file per attempt so failed or retried tasks cannot corrupt the output.
            name = uuid4().hex
            with fs.open_output_stream(f"{directory}/{name}") as output_stream:
                for part in row["parts"]:
                    with fs.open_input_stream(
                        FileSystem.from_uri(part)[1]
                    ) as input_stream:
                        shutil.copyfileobj(input_stream, output_stream)
            yield pa.record_batch({"file_path": [row["file_path"]], "name": [name]})

    manifest_rows = [
        (file_path, list(map(arrow_uri, parts)))
        for file_path, parts in chunks_by_file.items()
    ]
    manifest = literal_frame(
        spark, manifest_rows, columns(file_path=TEXT, parts=ArrayType(TEXT))
    )
    results = manifest.mapInArrow(
        concatenate_parts, "file_path string, name string"
    ).collect()
    return {file_path: f"{folder}/{name}" for file_path, name in results}
