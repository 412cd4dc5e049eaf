"""Order status history, derived from each order's successive records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, struct

from orderlake.functions.conditions import all_not_null
from orderlake.functions.text import lower_code
from orderlake.operators.sequences import (
    Sequences,
    next_value,
    key_total,
    previous,
    running_total,
)
from orderlake.sources.raw import read_raw
from orderlake.sources.schemas import ORDERS
from orderlake.storage.lakehouse import SILVER, Lakehouse


def build_status_history(order_records: DataFrame) -> DataFrame:
    """Return one row per run of consecutive records in which an order has the same status.

    Records without a status are ignored. Returning to an earlier status starts a new run.
    """
    records = order_records.select(
        "order_id", "record_no", "batch_no", lower_code("order_status").alias("status")
    ).filter(all_not_null(["order_id", "status"]))
    sequences = Sequences.measure(records, ["order_id"], "record_no")
    one = lit(1)
    run_starts = sequences.scan(
        records,
        previous_status=previous(col("status")),
        position=running_total(one),
        all_records=key_total(one),
    ).filter(~col("status").eqNullSafe(col("previous_status")))
    runs = sequences.scan(
        run_starts,
        step=running_total(one),
        next_run=next_value(struct("position", "batch_no")),
    )
    run_end = coalesce("next_run.position", col("all_records") + 1)
    return runs.select(
        "order_id",
        col("step").cast("int").alias("step_no"),
        "status",
        "previous_status",
        (run_end - col("position")).alias("record_count"),
        col("batch_no").alias("from_batch"),
        col("next_run.batch_no").alias("to_batch"),
        isnull("next_run").alias("is_current"),
    )


def order_status_history(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Write each order's status history, with the batch range in which each status was valid.

    Deduplication keeps only the latest status; this table preserves every transition.
    """
    history = build_status_history(read_raw(spark, data_dir, ORDERS))
    return (lake or Lakehouse.scratch(spark)).write(
        SILVER, "order_status_history", history
    )
