"""Toxicity scoring that compares language models trained on toxic and ordinary text.

Spark counts the bigrams of all labelled documents and stores the full models. If they fit in task
memory, scoring a corpus is a single pass with no shuffle; otherwise, rare terms are joined in.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    coalesce,
    col,
    count_if,
    exp,
    greatest,
    least,
    lit,
    log,
    octet_length,
    when,
)

from orderlake.llm.arrays import map_texts, run_starts, splitmix64, sigmoid
from orderlake.llm.corpus import (
    resolve_labels,
    join_labels,
    deduplicate_by_id,
    select_texts,
)
from orderlake.llm.kneser_ney import CLASSES, ClassModels, bigram_keys, word_pieces
from orderlake.llm.parcels import (
    BUCKET_TEXT_BYTES,
    PACKED_RECORDS_SCHEMA,
    Parcels,
    bucket_count,
)
from orderlake.llm.workspace import Workspace
from orderlake.operators.joins import prefilter_by_bitmap

# An n-gram is discriminative if it is at least MIN_LIFT times as frequent in one class and its
# log-likelihood ratio reaches MIN_EVIDENCE (a p-value of roughly 1e-4).
MIN_LIFT, MIN_EVIDENCE = 3, 9

# Occurrences of a bigram that share this many preceding tokens are duplicates of one passage.
TOKENS_PER_PASSAGE = 4

# Bigram record layout: the key, then per class the count, document frequency and contribution to
# its token's document frequency. Each document counts a token under only one bigram ending in it.
_KEY = 0
_COUNTS = slice(1, 3)
_TEXTS = slice(3, 5)
_PIECE_TEXTS = slice(5, 7)

_COUNT_COLUMNS = [
    f"{name}_{measure}"
    for measure in ("count", "contexts", "texts")
    for name in CLASSES
]


@dataclass(frozen=True)
class ToxicityModel:
    """Per-class language models and the logistic calibration of their log-likelihood margin."""

    models: ClassModels
    intercept: float
    slope: float
    toxic_share: float

    def score(self, ordinary: Column, toxic: Column) -> Column:
        """Return the probability that a text is toxic, given its mean log-likelihood per class."""
        if self.toxic_share in (0, 1):
            return lit(self.toxic_share)
        log_odds = self.intercept + self.slope * _compress_margin(toxic - ordinary)
        return coalesce(1 / (1 + exp(-log_odds)), lit(self.toxic_share))


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_held: int = 750_000
) -> ToxicityModel:
    """Train a model on every document labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

    Each task keeps at most `max_held` model terms in memory, at 24 bytes each; this affects the
    query plan but not the scores. Null labels are ignored, and conflicting labels resolve to toxic.
    If either class has no examples, every score is the fraction of toxic examples, or 0.
    """
    with Workspace("toxicity") as workspace:
        examples = workspace.store(
            join_labels(select_texts(docs), resolve_labels(labels, "toxic"))
        )
        models = _fit_class_models(examples, max_held, workspace)
        return ToxicityModel(models, *_fit_calibration(examples, models))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each document's `score` (0 to 1) and per-token log-likelihood under each model.

    Null texts and texts without words get null likelihoods and score the toxic class prior.
    Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    ordinary, toxic = map(col, CLASSES)
    return model.models.log_likelihoods(select_texts(docs)).select(
        "doc_id",
        model.score(ordinary, toxic).alias("score"),
        toxic.alias("toxic_likelihood"),
        ordinary.alias("ordinary_likelihood"),
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the documents that score below `threshold`, preserving all columns.

    Uses a plain filter if the model fits in task memory, and an anti join on id otherwise.
    """
    docs = deduplicate_by_id(docs)
    if not model.models.rare_kinds:
        return docs.filter(model.score(*model.models.held_likelihoods()) < threshold)
    rejected = score_toxicity(docs, model).filter(col("score") >= threshold)
    return docs.join(
        rejected.select("doc_id").hint("shuffle_hash"), "doc_id", "left_anti"
    )


def _fit_class_models(
    examples: DataFrame, max_held: int, workspace: Workspace
) -> ClassModels:
    size = octet_length("text")
    sizes = examples.select(F.sum(when(col("label"), size)), F.sum(size)).first()
    toxic_share = ((sizes[0] or 0) + 1) / ((sizes[1] or 0) + 2)
    llrs = _log_likelihood_ratios(toxic_share)
    is_unigram = col("history").isNull()
    is_discriminative = (
        greatest(*[llrs[name] * _context_diversity(name) for name in CLASSES])
        >= MIN_EVIDENCE
    )
    # A bigram must be discriminative both before and after passages are deduplicated.
    is_candidate = greatest(*llrs.values()) >= MIN_EVIDENCE
    counts = workspace.store(_count_ngrams(examples).filter(is_unigram | is_candidate))
    unigrams = counts.filter(is_unigram).withColumn("telling", is_discriminative)
    bigrams = workspace.store(
        _add_deduplicated_counts(counts.filter(~is_unigram), examples).filter(
            is_discriminative
        )
    )
    return ClassModels.estimate(unigrams, bigrams, max_held)


def _count_ngrams(examples: DataFrame) -> DataFrame:
    """Compute each n-gram's count, distinct history count and document frequency per class.

    Unigrams have a null `history`. Bigrams found in at most one document per class cannot be
    discriminative, so they contribute only to the unigram counts.
    """

    def combine_and_hash(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        merged = _sum_counts_by_key(records)
        return merged, splitmix64(merged[_KEY])

    partitioner = Parcels(
        bucket_count(examples), _PIECE_TEXTS.stop, combine_and_hash, rising=[_KEY]
    )
    packed = map_texts(
        examples,
        lambda batch: partitioner.pack(_extract_bigrams(batch)),
        PACKED_RECORDS_SCHEMA,
        BUCKET_TEXT_BYTES // 2,
    )
    schema = ", ".join(
        f"{column} long" for column in ["history", "piece", *_COUNT_COLUMNS]
    )
    partial_counts = partitioner.per_bucket(packed, _aggregate_ngram_bucket, schema)
    return partial_counts.groupBy("history", "piece").agg(
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    )


def _extract_bigrams(batch: pa.RecordBatch) -> np.ndarray:
    tokens, ids = word_pieces(batch["text"])
    rows, keys = tokens.rows, bigram_keys(tokens.previous(ids), ids)
    keys = keys[np.lexsort((keys, rows))]
    is_toxic = batch["label"].to_numpy(zero_copy_only=False)[rows]
    in_class = np.stack([~is_toxic, is_toxic])
    first_in_doc = [
        in_class & run_starts(rows, ngram_keys) for ngram_keys in (keys, keys >> 32)
    ]
    return np.vstack([keys, in_class, *first_in_doc])


def _sum_counts_by_key(records: np.ndarray) -> np.ndarray:
    ordered = records.take(np.argsort(records[_KEY]), axis=1)
    starts = np.flatnonzero(run_starts(ordered[_KEY]))
    return np.vstack(
        [ordered[_KEY, starts], np.add.reduceat(ordered[_KEY + 1 :], starts, axis=1)]
    )


def _aggregate_ngram_bucket(bucket: np.ndarray) -> pa.RecordBatch:
    """Return full counts for a bucket's recurring bigrams, then its partial unigram counts."""
    bigrams = _sum_counts_by_key(bucket)
    tokens = (bigrams[_KEY] >> 32) & 0xFFFFFFFF
    histories = bigrams[_KEY] & 0xFFFFFFFF
    counts = bigrams[_COUNTS]
    doc_freqs = bigrams[_TEXTS]
    recurring = np.vstack([histories, tokens, counts, counts > 0, doc_freqs])[
        :, doc_freqs.max(axis=0) > 1
    ]
    starts = np.flatnonzero(run_starts(tokens))
    sums = np.add.reduceat(
        np.vstack([counts, counts > 0, bigrams[_PIECE_TEXTS]]), starts, axis=1
    )
    unigrams = np.vstack([np.full_like(starts, -1), tokens[starts], sums])
    history, *other_columns = np.hstack([recurring, unigrams])
    columns = [pa.array(history, mask=history < 0), *other_columns]
    return pa.record_batch(columns, names=["history", "piece", *_COUNT_COLUMNS])


def _add_deduplicated_counts(bigrams: DataFrame, examples: DataFrame) -> DataFrame:
    """Per class, count distinct preceding tokens and cap document frequency at distinct passages."""
    join_keys = ["history", "piece"]
    schema = "history long, piece long, context long, passage long, label boolean"
    passages = prefilter_by_bitmap(
        map_texts(examples, _extract_bigram_occurrences, schema), bigrams, join_keys
    ).distinct()
    totals, doc_freqs = {}, {}
    for name, in_class in zip(CLASSES, (~col("label"), col("label")), strict=True):
        totals[f"{name}_contexts"] = count_if(in_class)
        totals[f"{name}_passages"] = F.sum(when(in_class, col("count")).otherwise(0))
        doc_freqs[f"{name}_texts"] = least(f"{name}_texts", f"{name}_passages")
    contexts = passages.groupBy(*join_keys, "label", "context").count()
    counts = contexts.groupBy(*join_keys).agg(
        *[total.alias(name) for name, total in totals.items()]
    )
    return bigrams.drop(*totals).join(counts, join_keys).withColumns(doc_freqs)


def _extract_bigram_occurrences(batch: pa.RecordBatch) -> pa.RecordBatch:
    tokens, ids = word_pieces(batch["text"])
    histories = tokens.previous(ids)
    passage_hashes = contexts = tokens.previous(histories)
    for _ in range(TOKENS_PER_PASSAGE - 1):
        passage_hashes = (
            splitmix64(tokens.previous(passage_hashes)).view(np.int64) + contexts
        )
    columns = [
        histories,
        ids,
        contexts,
        passage_hashes,
        batch["label"].take(tokens.rows),
    ]
    return pa.record_batch(
        columns, names=["history", "piece", "context", "passage", "label"]
    )


def _log_likelihood_ratios(toxic_share: float) -> dict[str, Column]:
    """Return an n-gram's log-likelihood ratio per class, or 0 if its lift or support is too low.

    Both classes use document frequency, so repetition within a document adds no evidence.
    """

    def class_llr(name: str, other: str, share: float) -> Column:
        class_docs = col(f"{name}_texts")
        other_docs = col(f"{other}_texts")
        terms = [
            when(
                observed > 0,
                observed * log(observed / ((class_docs + other_docs) * prior)),
            ).otherwise(0)
            for observed, prior in ((class_docs, share), (other_docs, 1 - share))
        ]
        has_min_lift = (class_docs > 1) & (
            class_docs / share >= MIN_LIFT * other_docs / (1 - share)
        )
        return when(has_min_lift, terms[0] + terms[1]).otherwise(0)

    return {
        "ordinary": class_llr("ordinary", "toxic", 1 - toxic_share),
        "toxic": class_llr("toxic", "ordinary", toxic_share),
    }


def _context_diversity(class_name: str) -> Column:
    """Return an n-gram's evidence weight: distinct contexts per document in a class, capped at 1.

    Near-duplicates add documents but few contexts, so they are down-weighted. The ratio between
    classes is unchanged, so at the same rates a larger corpus never has less evidence.
    """
    contexts = col(f"{class_name}_contexts")
    doc_freq = col(f"{class_name}_texts")
    return when(contexts < doc_freq, contexts / doc_freq).otherwise(1)


def _compress_margin(margin: Column) -> Column:
    """Scale the margin by 100 and apply asinh to dampen extreme values from very short texts."""
    return asinh(100 * margin)


def _fit_calibration(
    examples: DataFrame, models: ClassModels
) -> tuple[float, float, float]:
    """Fit a logistic regression on binned margins; return the intercept, slope and toxic share."""
    scored = (
        models.log_likelihoods(examples).dropna().join(examples.drop("text"), "doc_id")
    )
    bins = scored.groupBy(
        F.round(_compress_margin(col("toxic") - col("ordinary")), 2), "label"
    )
    margin, label, count = (
        np.array(sorted(bins.count().collect()), float).reshape(-1, 3).T
    )
    features = np.stack([np.ones_like(margin), margin])
    ridge = 0.1 * np.eye(2)
    coefficients = np.zeros(2)
    for _ in range(200):
        probability = sigmoid(coefficients @ features)
        gradient = features @ (count * (probability - label)) + ridge @ coefficients
        hessian = (
            features * count * probability * (1 - probability)
        ) @ features.T + ridge
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1, np.abs(step).max())
    return *coefficients.tolist(), float(count @ label / max(count.sum(), 1))
