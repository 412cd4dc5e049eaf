"""Score document quality with logistic regression on hashed word n-grams.

Training uses FTRL-Proximal (follow-the-regularised-leader) from McMahan et al., "Ad Click
Prediction: a View from the Trenches" (2013), whose L1 term yields sparse weights. Shards of the
training set are processed in parallel, and their optimiser states are averaged after each epoch.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, pmod, xxhash64

from orderlake.llm.arrays import map_texts, splitmix64, sigmoid
from orderlake.llm.corpus import resolve_labels, join_labels, select_texts
from orderlake.llm.words import Words
from orderlake.llm.workspace import Workspace

BIAS = 0

# Byte classes for word shapes: uppercase -> "A", digits -> "0", lowercase and non-ASCII -> "a".
_BYTE_KINDS = np.arange(256, dtype=np.uint64)
_BYTE_KINDS[list(string.ascii_uppercase.encode())] = ord("A")
_BYTE_KINDS[list(string.digits.encode())] = ord("0")
_BYTE_KINDS[[*string.ascii_lowercase.encode(), *range(128, 256)]] = ord("a")


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Up to `max_examples` labelled documents are sampled by id hash."""

    max_examples: int = 40_000
    feature_bits: int = 18
    shards: int = 16
    epochs: int = 4
    rate: float = 2.0
    smoothing: float = 0.05
    l1: float = 0.01
    l2: float = 0.001

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Compute the weights minimising the regularised loss from the FTRL accumulators (z, n)."""
        z, n = state
        thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded / ((self.smoothing + np.sqrt(n)) / self.rate + self.l2)


@dataclass(frozen=True)
class QualityModel:
    """Sparse model: the non-zero weights and their indices among 2 ** `feature_bits` features."""

    feature_bits: int
    features: np.ndarray
    weights: np.ndarray


def train_quality(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train a classifier on the documents labelled 0 or 1 in `labels` (`doc_id`, `quality`).

    Null labels are ignored, and conflicting labels resolve to 1. Without examples, all weights are
    zero and every score is 0.5. The model does not depend on how the input is partitioned.
    """
    texts = select_texts(docs)
    matched = resolve_labels(labels, "quality").join(texts, "doc_id", "left_semi")
    state = np.zeros((2, 2**config.feature_bits))
    with Workspace("quality") as workspace:
        sample = workspace.store(
            matched.orderBy(xxhash64("doc_id")).limit(config.max_examples)
        )
        examples = workspace.store(join_labels(texts, sample))
        shard = pmod(
            F.hash("doc_id"), lit(min(config.shards, sample.count() // 1000 + 1))
        )
        for epoch in range(config.epochs):
            state = _train_epoch(
                examples.withColumn("shard", shard), state, epoch, config
            )
    weights = config.weights(state)
    features = np.flatnonzero(weights)
    return QualityModel(config.feature_bits, features, weights[features])


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each document's `score` from 0 to 1: the sigmoid of its weighted feature sum.

    Null or blank texts are scored using only the bias. Rows with a null id are dropped, and the
    rest are deduplicated by id.
    """

    def score_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        weights = np.zeros(2**model.feature_bits)
        weights[model.features] = model.weights
        words = Words.as_written(batch["text"])
        word_scores = weights[_extract_features(words, model.feature_bits)].sum(axis=0)
        mean_scores = np.bincount(words.rows, word_scores, len(batch)) / np.maximum(
            words.counts, 1
        )
        scores = sigmoid(weights[BIAS] + mean_scores)
        return pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

    return map_texts(select_texts(docs), score_batch, "doc_id long, score double")


def _extract_features(words: Words, feature_bits: int) -> np.ndarray:
    """Return feature indices for the word and word-shape unigrams and bigrams ending at each word.

    A shape encodes the word's first and last character classes, its length, and whether it repeats
    the previous word. This lets the model detect all-caps text and repetition even in unseen words.
    A feature's value in a text is its count divided by the number of words.
    """
    data = np.frombuffer(words.data, np.uint8)
    hashes = words.hashes()
    length_bins = np.minimum(words.ends - words.starts, 24).view(np.uint64) // 3
    shapes = splitmix64(
        _BYTE_KINDS[data[words.starts]] << 24
        | _BYTE_KINDS[data[words.ends - 1]] << 16
        | length_bins << 8
        | (hashes == words.previous(hashes))
    )
    ngrams = [
        ngram
        for h in (hashes, shapes)
        for ngram in (h, h + splitmix64(words.previous(h)))
    ]
    return np.maximum(np.stack(ngrams) >> (64 - feature_bits), BIAS + 1).view(np.int64)


def _train_epoch(
    examples: DataFrame, state: np.ndarray, epoch: int, config: TrainingConfig
) -> np.ndarray:
    """Train each shard for one epoch starting from `state`, and return the averaged state."""

    def train_shard(shard: pa.Table) -> pa.Table:
        order = np.argsort(splitmix64(splitmix64(shard["doc_id"].to_numpy()) + epoch))
        shard_state = state.copy()
        for batch in shard.take(order).to_batches(max_chunksize=64):
            _train_on_batch(shard_state, batch, config)
        updated_features = np.flatnonzero(
            (shard_state != state).any(axis=0) | (np.arange(state.shape[1]) == BIAS)
        )
        delta_z, delta_n = (shard_state - state)[:, updated_features]
        return pa.table(
            {"feature": updated_features, "lead": delta_z, "square": delta_n}
        )

    deltas = examples.groupBy("shard").applyInArrow(
        train_shard, "feature long, lead double, square double"
    )
    delta_sums = deltas.groupBy("feature").agg(
        F.sum("lead"), F.sum("square"), count("*")
    )
    with Workspace("quality") as workspace:
        totals = workspace.store(
            delta_sums.toDF("feature", "lead", "square", "shards")
        ).toArrow()
    features, delta_z, delta_n, shard_counts = (
        column.to_numpy() for column in totals.columns
    )
    averaged_state = state.copy()
    averaged_state[:, features] += np.stack([delta_z, delta_n]) / shard_counts.max(
        initial=1
    )
    return averaged_state


def _train_on_batch(
    state: np.ndarray, batch: pa.RecordBatch, config: TrainingConfig
) -> None:
    """Update `state` in place with one FTRL step per example, on its active features only."""
    words = Words.as_written(batch["text"])
    doc_ngrams = np.split(
        _extract_features(words, config.feature_bits), words.bounds[1:-1], axis=1
    )
    for ngrams, label in zip(doc_ngrams, batch["label"].to_pylist(), strict=True):
        features, counts = np.unique(ngrams, return_counts=True)
        features = np.append(features, BIAS)
        values = np.append(counts / max(ngrams.shape[1], 1), 1)
        z, n = active_state = state.take(features, axis=1)
        weights = config.weights(active_state)
        gradient = (sigmoid((weights * values).sum()) - label) * values
        updated_n = n + gradient**2
        sigma = (np.sqrt(updated_n) - np.sqrt(n)) / config.rate
        state[0, features] = z + gradient - sigma * weights
        state[1, features] = updated_n
