"""Scratch space for intermediate results in the cluster's shared checkpoint folder."""

import tempfile
from collections.abc import Callable
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from orderlake.storage.files import read_folders

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Lineage tracking callback, invoked with the folder and DataFrame of each materialized result.
ON_MATERIALIZE: ContextVar[Callable[[str, DataFrame], None]] = ContextVar(
    "on_materialize"
)


def new_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path that is accessible to all executors."""
    return f"{_shared_root(spark).rstrip('/')}/orderlake/{purpose}-{uuid4().hex}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write the rows to scratch space and read them back.

    This truncates the Spark lineage and lets downstream steps reuse one computation. Unlike a
    cache, the result survives executor loss.
    """
    folder = new_scratch_folder(rows.sparkSession, purpose)
    rows.write.parquet(folder)
    if listener := ON_MATERIALIZE.get(None):
        listener(folder, rows)
    return read_folders(rows.sparkSession, [folder], rows.schema)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="orderlake-"))
    return sc.getCheckpointDir()
