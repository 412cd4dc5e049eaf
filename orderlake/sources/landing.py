"""Discover landed CSV files and load them into a declared schema in permissive mode."""

from collections import Counter
from collections.abc import Sequence
from os import PathLike

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace, url_decode, when

from orderlake.sources.schemas import ORDERS, Source
from orderlake.storage.files import Files, base_name, escape_glob

SOURCE_FILE = "_source_file"

# CSV with a header row, quotes escaped by doubling, and ISO timestamps that default to UTC.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd[[' ']['T']HH:mm[:ss][.SSSSSS][XXX]]",
    "enableDateTimeParsingFallback": "false",
}

# JSON Lines with microsecond-precision timestamps.
JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]",
}


def find_files(
    spark: SparkSession,
    path: str | PathLike,
    pattern: str = "*.csv",
    single_file: bool = False,
) -> list[str]:
    """Resolve a path to a sorted list of files.

    The path may be a file, a folder or a glob. A folder resolves to its top-level files that match
    `pattern`, which may be an empty list. As in Spark, names that start with `.` or `_` are
    skipped.
    """
    path = str(path)
    fs = Files(spark, path)
    if fs.is_file(path):
        return [fs.qualified(path)]
    if fs.is_folder(path):
        if single_file:
            raise ValueError(f"Expected a single file, but {path} is a folder")
        matches = fs.files_matching(f"{escape_glob(path)}/{pattern}")
    else:
        matches = [] if single_file else fs.files_matching(path)
        if not matches:
            raise FileNotFoundError(f"There is no input at {path}")
    return [file for file in matches if not base_name(file).startswith((".", "_"))]


def get_unique_file_names(files: Sequence[str]) -> list[str]:
    """Return the base names for use as file identifiers, raising ValueError on duplicates."""
    names = [base_name(file) for file in files]
    if duplicates := [name for name, count in Counter(names).items() if count > 1]:
        raise ValueError(
            f"Files in different folders have the same name: {', '.join(duplicates)}"
        )
    return names


def source_file() -> Column:
    """Return a column with the URL-decoded base name of each row's source file."""
    encoded = col("_metadata.file_name")
    decoded = url_decode(replace(encoded, lit("+"), lit("%2B")))
    return when(encoded.contains("%"), decoded).otherwise(encoded).alias(SOURCE_FILE)


def read_csv(spark: SparkSession, files: Sequence[str], source: Source) -> DataFrame:
    """Read each line after the header using the source's schema, and add `_source_file`.

    Fields are mapped by position, not by header name. Missing, empty and unparseable fields become
    null, extra fields are dropped, and lines with only spaces and control characters are skipped.
    Large files are read in parallel.
    """
    reader = spark.read.options(**CSV_OPTIONS).schema(source.schema)
    return reader.csv([escape_glob(file) for file in files]).select("*", source_file())


def load_csv(
    spark: SparkSession, path: str | PathLike, source: Source, single_file: bool = False
) -> DataFrame:
    """Load a source from a file, a landing folder or a glob, keeping every record."""
    files = find_files(spark, path, source.file_pattern, single_file)
    return read_csv(spark, files, source).drop(SOURCE_FILE)


def load_orders(
    spark: SparkSession, path: str | PathLike, single_file: bool = False
) -> DataFrame:
    """Load orders CSV into the eight-column orders schema.

    Raises FileNotFoundError if nothing matches `path`, and ValueError if `single_file` is set and
    `path` is a folder.
    """
    return load_csv(spark, path, ORDERS, single_file)
