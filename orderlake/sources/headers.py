"""Read CSV headers without scanning entire files."""

import csv
import io
from collections.abc import Iterator, Sequence
from itertools import dropwhile

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from orderlake.sources.landing import SOURCE_FILE, get_unique_file_names
from orderlake.sources.literal import literal_frame
from orderlake.sources.records import MAX_RECORD_BYTES
from orderlake.sources.schemas import TEXT, columns
from orderlake.storage.files import arrow_uri

FILES_PER_TASK = 200


def read_headers(
    spark: SparkSession,
    files: Sequence[str],
    keep_byte_order_mark: bool = False,
    skip_blank_lines: bool = False,
    max_field_chars: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Return one row per file with `_source_file` and `header`, the fields of its first record.

    Spark's readers would scan entire files, strip the byte-order mark and rename duplicate or
    empty columns, so executors read just the first record directly. Empty files yield an empty
    header. A field longer than `max_field_chars` indicates an unclosed quote and fails the job.
    """
    encoding = "utf-8" if keep_byte_order_mark else "utf-8-sig"

    # Both functions are self-contained, so that executors need PyArrow but not this package.
    def read_header(uri: str) -> list[str]:
        fs, path = FileSystem.from_uri(uri)
        stream = fs.open_input_stream(path)
        with io.TextIOWrapper(
            stream, encoding, errors="replace", newline=""
        ) as text_stream:
            lines = dropwhile(
                lambda line: skip_blank_lines and not line.strip(" \r\n"), text_stream
            )
            csv.field_size_limit(max_field_chars)
            try:
                return next(csv.reader(lines)) or [""]
            except StopIteration:
                return []
            except csv.Error as error:
                raise ValueError(
                    f"The header of {uri} cannot be read: {error}"
                ) from None

    def read_batch_headers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            headers = pa.array(
                map(read_header, batch["uri"].to_pylist()), pa.list_(pa.string())
            )
            yield pa.record_batch({SOURCE_FILE: batch["name"], "header": headers})

    manifest_rows = zip(
        get_unique_file_names(files), map(arrow_uri, files), strict=True
    )
    manifest = literal_frame(spark, manifest_rows, columns(name=TEXT, uri=TEXT))
    coalesced = manifest.coalesce(len(files) // FILES_PER_TASK + 1)
    return coalesced.mapInArrow(
        read_batch_headers, f"{SOURCE_FILE} string, header array<string>"
    )
