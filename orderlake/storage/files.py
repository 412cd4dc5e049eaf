"""File listing, renaming and I/O on the cluster's file system. This module never deletes files."""

import re
from collections.abc import Iterable, Sequence
from urllib.parse import quote, unquote

from pyspark.errors import IllegalArgumentException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def base_name(path: str) -> str:
    """Return the last component of a path."""
    return path.rpartition("/")[2]


def arrow_uri(path: str) -> str:
    """Convert a qualified Hadoop path to a URI that PyArrow can open on an executor."""
    return re.sub(r"\As3a:", "s3:", quote(path, safe=":/@"))


class Files:
    """Wrapper around the Hadoop file system for `location`: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualified(self, path: str) -> str:
        """Return the absolute path, including the file system scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._system.isDirectory(self._path(path))

    def files_matching(self, pattern: str) -> list[str]:
        """Return the sorted full paths of the files that match a glob pattern."""
        return sorted(
            entry.getPath().toString()
            for entry in self._glob(pattern)
            if entry.isFile()
        )

    def subfolders(self, folder: str) -> list[str]:
        """Return the sorted full paths of the immediate subfolders of `folder`."""
        children = self._glob(f"{escape_glob(folder)}/*")
        return sorted(
            entry.getPath().toString() for entry in children if entry.isDirectory()
        )

    def size(self, folder: str) -> int:
        """Return the total size in bytes of all files under a folder."""
        return self._system.getContentSummary(self._path(folder)).getLength()

    def make_folder(self, folder: str) -> None:
        self._system.mkdirs(self._path(folder))

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder, raising `FileExistsError` if the target exists."""
        destination = self._path(target)
        if self._system.exists(destination):
            raise FileExistsError(f"{target} already exists")
        self._system.mkdirs(destination.getParent())
        if not self._system.rename(self._path(source), destination):
            raise OSError(f"Could not move {source} to {target}")

    def write_text(self, path: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = f"{path}.draft"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _glob(self, pattern: str) -> Sequence:
        try:
            return self._system.globStatus(self._path(pattern)) or []
        except IllegalArgumentException as error:
            if "URISyntaxException" not in str(error):
                raise
            raise ValueError(
                f"Hadoop cannot read a file with a colon in its name: {error}"
            ) from None


def write_parts(
    rows: DataFrame,
    by: Sequence[str],
    folder: str,
    file_format: str = "parquet",
    **options: object,
) -> dict[str, str]:
    """Write the rows in one pass, partitioned by the `by` columns, which the data files omit.

    Returns the partition folders, keyed by the string value of the first partition column.
    """
    rows.write.partitionBy(*by).format(file_format).options(**options).save(folder)
    partition_folders = Files(rows.sparkSession, folder).subfolders(folder)
    return {
        unquote(base_name(path).partition("=")[2]): path for path in partition_folders
    }


def read_folders(
    spark: SparkSession, folders: Iterable[str], schema: StructType, **options: str
) -> DataFrame:
    """Read Parquet paths with a known schema, or return an empty DataFrame if none are given."""
    paths = [escape_glob(folder) for folder in folders]
    if paths:
        return spark.read.schema(schema).options(**options).parquet(*paths)
    # Built this way, the empty relation is pruned from joins and unions by the optimizer.
    nulls = [
        f"CAST(NULL AS {field.dataType.simpleString()}) `{field.name}`"
        for field in schema
    ]
    return spark.range(0).selectExpr(*nulls).limit(0)
