"""Helpers for reading text tables, and the null and duplicate handling shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    max_by,
    octet_length,
    regexp_count,
    struct,
    to_json,
)

from orderlake.operators.joins import prefilter_by_bitmap
from orderlake.storage.files import escape_glob

WHITE_SPACE = " \t\n\v\f\r"

# This many labels produce a broadcast table of about 64 MB.
MAX_BROADCAST_LABELS = 1_000_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `data_dir`."""
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def deduplicate_by_id(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Drop rows with a null id and keep one row per id.

    Among duplicates, the row whose text sorts last is kept, with ties broken by the greatest JSON
    representation. If there are no duplicates, only the ids are shuffled.
    """
    valid_df = df.filter(col(key).isNotNull())
    if valid_df.groupBy(key).count().filter("count > 1").isEmpty():
        return valid_df
    struct_df = valid_df.select(struct("*").alias("row"))
    text = col("row.text") if "text" in df.columns else lit("")
    max_row = max_by("row", struct(text, to_json("row"))).alias("row")
    return struct_df.groupBy(col("row")[key]).agg(max_row).select("row.*")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select a non-null `doc_id` and `text` for each document, deduplicated by id."""
    return deduplicate_by_id(docs.select(col("doc_id").cast("long"), filled("text")))


def filled(column: str) -> Column:
    """Cast a column to string and replace nulls with empty strings."""
    return coalesce(col(column).cast("string"), lit("")).alias(column)


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace."""
    return regexp_count(text, lit(r"[^\x20\x09-\x0D]+")).cast("long")


def total_text_bytes(texts: DataFrame) -> int:
    """Return the total size of the `text` column in bytes."""
    return texts.select(F.sum(octet_length("text"))).first()[0] or 0


def resolve_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one boolean `label` per `doc_id`. Nulls are ignored and conflicts resolve to true."""
    binary_labels = labels.select(
        col("doc_id").cast("long"), (col(column).cast("int") != 0)
    )
    return (
        binary_labels.toDF("doc_id", "label")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )


def join_labels(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner join texts with their labels on `doc_id`.

    Up to `MAX_BROADCAST_LABELS` labels are broadcast. Above that, the labelled texts are shuffled.
    """
    if labels.count() <= MAX_BROADCAST_LABELS:
        return texts.join(broadcast(labels), "doc_id")
    return prefilter_by_bitmap(texts, labels, ["doc_id"]).join(labels, "doc_id")


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether `doc_id` hashes to `fold`, out of `n_folds` deterministic folds."""
    return crc32(col("doc_id").cast("string")) % n_folds == fold
