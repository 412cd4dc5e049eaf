"""Intermediate tables in the cluster's shared checkpoint folder.

Each step of an operator is materialized there and read back. Losing an executor therefore
recomputes at most part of one step, and only that step's shuffle files occupy executor disks.
"""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from orderlake.storage.files import read_folders
from orderlake.storage.scratch import new_scratch_folder

STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Texts are processed in small slices, so larger batches would only waste off-heap memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

_lock = Lock()
_running_steps: Counter[SparkSession] = Counter()
_original_settings: dict[SparkSession, dict[str, str]] = {}


class Workspace:
    """Manages the intermediate tables of one operator run. Deletes only folders it created."""

    def __init__(self, purpose: str):
        self._purpose = purpose
        self._temporary: dict[DataFrame, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.release(*self._temporary)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize `df` as a temporary table, deleted on release or when the workspace closes."""
        materialized, folder = self._write(df)
        self._temporary[materialized] = folder
        return materialized

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize a table that outlives the workspace, for the operator's result to read."""
        return self._write(df)[0]

    def release(self, *tables: DataFrame) -> None:
        """Delete the files of tables returned by `store`."""
        for table in tables:
            spark = table.sparkSession
            path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
                self._temporary.pop(table)
            )
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)

    def _write(self, df: DataFrame) -> tuple[DataFrame, str]:
        spark = df.sparkSession
        folder = new_scratch_folder(spark, self._purpose)
        with _step_settings(spark):
            df.write.parquet(folder, mode="errorifexists")
        return read_folders(spark, [folder], df.schema), folder


@contextmanager
def _step_settings(spark: SparkSession) -> Iterator[None]:
    """Apply `STEP_SETTINGS`, and restore the session config once no thread is running a step."""
    with _lock:
        if not _running_steps[spark]:
            _original_settings[spark] = {
                key: spark.conf.get(key) for key in STEP_SETTINGS
            }
            for key, value in STEP_SETTINGS.items():
                spark.conf.set(key, value)
        _running_steps[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _running_steps[spark] -= 1
            if not _running_steps[spark]:
                del _running_steps[spark]
                for key, value in _original_settings.pop(spark).items():
                    spark.conf.set(key, value)
