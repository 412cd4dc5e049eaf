"""Replay stored data into a stream's input directory in chunks, to backfill the stream.

Each replay writes only data that is not yet in the directory, so it can be interrupted, and rerun
when the source has grown. It yields the input directory after each chunk, and at least once.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from orderlake.sources.archive import restore_landing
from orderlake.sources.landing import JSON_OPTIONS, find_files
from orderlake.sources.schemas import Source
from orderlake.storage.files import Files, base_name, escape_glob, write_parts
from orderlake.storage.lakehouse import Lakehouse
from orderlake.storage.scratch import materialize

DEFAULT_REPLAY_CHUNKS = 3


def replay_table(
    lake: Lakehouse,
    name: str,
    df: DataFrame,
    order_col: str,
    num_chunks: int = DEFAULT_REPLAY_CHUNKS,
    as_json: bool = False,
) -> Iterator[str]:
    """Write rows as Parquet or JSON Lines in roughly equal chunks, split on a non-null column."""
    input_dir = lake.inbox_folder(name)
    fs = Files(lake.spark, input_dir)
    file_format, options = ("json", JSON_OPTIONS) if as_json else ("parquet", {})
    existing_chunks = fs.subfolders(input_dir)
    if existing_chunks:
        paths = list(map(escape_glob, existing_chunks))
        replayed_df = lake.spark.read.load(paths, file_format, df.schema, **options)
        df = materialize(df.exceptAll(replayed_df), "undelivered")

    position = col(order_col).cast("double").alias("position")
    probabilities = [i / num_chunks for i in range(1, num_chunks)]
    boundaries = (
        df.select(position).approxQuantile("position", probabilities, 0.01)
        if probabilities
        else []
    )
    chunk_col = sum(
        ((position > boundary).cast("int") for boundary in boundaries), lit(0)
    )
    chunked_df = df.withColumn("piece", chunk_col)
    staged = write_parts(
        chunked_df, ["piece"], lake.staging_folder(), file_format, **options
    )

    fs.make_folder(input_dir)
    for sequence_no, chunk_id in enumerate(
        sorted(staged, key=int), start=len(existing_chunks)
    ):
        fs.move(staged[chunk_id], f"{input_dir}/piece-{sequence_no:06d}")
        yield input_dir
    if not staged:
        yield input_dir


def replay_files(
    lake: Lakehouse, data_dir: str, sources: Sequence[Source], num_chunks: int
) -> Iterator[str]:
    """Restore the sources' archived files and replay them in equal chunks, oldest first."""
    restored_dir = restore_landing(lake.spark, data_dir, sources, lake.staging_folder())
    paths = [
        path
        for source in sources
        for path in find_files(lake.spark, restored_dir, source.file_pattern)
    ]
    staged = sorted(paths, key=lambda path: base_name(path).partition("-")[::-1])
    input_dir = lake.inbox_folder("landing")
    fs = Files(lake.spark, input_dir)
    fs.make_folder(input_dir)
    for i in range(num_chunks):
        for path in staged[
            i * len(staged) // num_chunks : (i + 1) * len(staged) // num_chunks
        ]:
            target = f"{input_dir}/{base_name(path)}"
            if not fs.is_file(target):
                fs.move(path, target)
        yield input_dir
