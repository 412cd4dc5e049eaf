"""Five-stage pipeline that builds a training mix from raw documents using `orderlake.llm`.

Each stage takes `(spark, docs, sf_dir)`. `sf_dir` is the data directory, which also contains the
labels and the benchmark. Every stage treats null text as empty, drops rows with a null `doc_id`,
deduplicates by `doc_id`, and passes other columns through unchanged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from orderlake.llm.corpus import deduplicate_by_id, read_table
from orderlake.llm.decontamination import drop_contaminated
from orderlake.llm.jaccard import drop_near_duplicates
from orderlake.llm.jobs import build_toxicity_model, build_training_mix
from orderlake.llm.lines import apply_bitmaps, keep_bitmaps
from orderlake.llm.toxicity import drop_toxic
from orderlake.llm.workspace import Workspace


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled data in `sf_dir`."""
    return drop_toxic(docs, build_toxicity_model(spark, sf_dir))


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many documents and recompute `n_chars`, keeping every document."""
    docs = deduplicate_by_id(docs)
    cleaned = apply_bitmaps(docs, keep_bitmaps(docs))
    return cleaned.withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in `sf_dir`."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Return one row per document sample, adding `domain`, `n_tokens`, `epoch` and `draw`.

    Existing columns with these names are overwritten. Documents without words are never sampled.
    """
    docs = deduplicate_by_id(docs)
    mix_columns = ["domain", "n_tokens", "epoch", "draw"]
    samples = build_training_mix(docs).select("doc_id", *mix_columns)
    return docs.drop(*mix_columns).join(samples.hint("shuffle_hash"), "doc_id")


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_common_lines),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = Workspace(name).keep(stage(spark, docs, sf_dir))
    return docs
