"""Jobs that run the operators on the tables in a data directory, with production settings.

The directory contains `documents`, `labels`, `benchmark`, `pages` and `conversations`. Jobs that
remove text return a digest of the remaining text; call the operator directly for the text itself.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    regexp_replace,
    sha2,
    trim,
    when,
)

from orderlake.llm.chat import format_chats
from orderlake.llm.corpus import filled, in_fold, read_table
from orderlake.llm.decontamination import build_contamination_report
from orderlake.llm.exact import exact_duplicates
from orderlake.llm.html_templates import extract_main_text
from orderlake.llm.jaccard import jaccard_components, jaccard_join
from orderlake.llm.lines import apply_bitmaps, keep_bitmaps
from orderlake.llm.mixing import MixConfig, mix_sources
from orderlake.llm.quality import score_quality, train_quality
from orderlake.llm.substrings import remove_repeats
from orderlake.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity

# Sources in each curated domain. Any other source defaults to "web".
DOMAINS = {
    "reference": ["src10", "src11", "src12", "src13", "src14"],
    "books": ["src15", "src16", "src17"],
    "forums": ["src18", "src19"],
}

TRAINING_MIX = MixConfig(
    weights={
        "domain": {"web": 50, "reference": 25, "books": 15, "forums": 10},
        "lang": {"en": 50, "de": 18, "fr": 18, "es": 14},
    },
    max_epochs=3,
    seed=17,
)


def find_near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate component (5-word shingles, Jaccard >= 0.8)."""
    return jaccard_components(read_table(spark, data_dir, "documents"))


def near_duplicate_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component and its number of direct matches."""
    return jaccard_join(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out a fifth of the documents for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    scores = score_toxicity(docs, build_toxicity_model(spark, data_dir))
    return _add_prediction(scores, in_fold(0, 5), threshold=0.5)


def build_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents, excluding the held-out fold."""
    labels = read_table(spark, data_dir, "labels").filter(~in_fold(0, 5))
    return train_toxicity(read_table(spark, data_dir, "documents"), labels)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a training mix with as many tokens as the corpus, one row per document and epoch."""
    return build_training_mix(read_table(spark, data_dir, "documents"))


def build_training_mix(docs: DataFrame, config: MixConfig = TRAINING_MIX) -> DataFrame:
    """Mix documents with `lang` and `source` columns, mapping sources to domains via `DOMAINS`."""
    cases = [
        when(col("source").isin(sources), name) for name, sources in DOMAINS.items()
    ]
    domain = coalesce(*cases, lit("web")).alias("domain")
    mix = mix_sources(docs.select("doc_id", "text", domain, "lang", "source"), config)
    levels = [
        col("leaf")[depth].alias(level) for depth, level in enumerate(config.levels)
    ]
    return mix.select("doc_id", *levels, "n_tokens", "epoch", "draw")


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, with its length in code points."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return texts.select("page_id", "url", "text", n_chars, "templated")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality, holding out a quarter of the documents for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    model = train_quality(
        docs, read_table(spark, data_dir, "labels").filter(~in_fold(2, 4))
    )
    return _add_prediction(score_quality(docs, model), in_fold(2, 4), threshold=0.7)


def check_benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items that each document contains."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return build_contamination_report(docs, benchmark)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 20-word spans, and return word counts and a digest per document."""
    deduped = remove_repeats(read_table(spark, data_dir, "documents"))
    normalized_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    digest = sha2(normalized_text, 256).alias("kept_sha256")
    return deduped.select("doc_id", "n_words", "n_removed", digest)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long lines found in three or more documents; return line counts and digests."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", filled("text"))
    bitmaps = keep_bitmaps(docs)
    digests = apply_bitmaps(docs, bitmaps).select(
        "doc_id", sha2("text", 256).alias("kept_sha256")
    )
    return bitmaps.drop("keep_runs").join(digests, "doc_id")


def chat_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the conversations as 512-token training windows with loss masks."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace."""
    return exact_duplicates(read_table(spark, data_dir, "documents")).drop("identity")


def _add_prediction(scores: DataFrame, held_out: Column, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)
