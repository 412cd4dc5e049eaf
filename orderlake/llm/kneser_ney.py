"""Two interpolated Kneser-Ney bigram models, one per class, that back off to pooled counts.

Only discriminative n-grams get class-specific estimates. A class's remaining probability mass is
distributed over everything else in proportion to the pooled continuation counts of both classes.
A rare word therefore has the same weight in both models, instead of favouring whichever class
happened to contain it.

The log probability of a word piece is the sum of three terms: a unigram term, its history's backoff
weight, and a bigram term. Both models are stored as one table of terms that grows with the corpus.
Tasks keep a bounded number of frequent terms in memory, and the rest are looked up with a join.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    lit,
    log,
    log2,
    shiftleft,
    struct,
    try_divide,
    when,
)

from orderlake.llm.arrays import (
    lengths_to_offsets,
    lookup_indices,
    map_texts,
    apply_text_udf,
    splitmix64,
    explode_indices,
)
from orderlake.llm.words import Words
from orderlake.llm.workspace import Workspace
from orderlake.operators.joins import lookup_join, union_by_name, prefilter_by_bitmap

DISCOUNT = 0.75

# Longer words are split into a stem and a suffix, so that inflected forms share counts.
STEM_BYTES = 5

CLASSES = ("ordinary", "toxic")

# Kinds of log-probability term: unigram, backoff weight and bigram.
TERM_KINDS = PIECE, HISTORY, BIGRAM = range(3)

_SUMS_SCHEMA = "n_pieces long, ordinary double, toxic double"


def word_pieces(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Split words into stems and suffixes, and return the pieces with a 32-bit id for each."""
    words = Words.folded(texts)
    n_pieces = 1 + (words.ends - words.starts > STEM_BYTES)
    word_idx, is_suffix = explode_indices(n_pieces)
    starts = words.starts[word_idx] + STEM_BYTES * is_suffix
    ends = np.where(
        is_suffix,
        words.ends[word_idx],
        np.minimum(words.ends[word_idx], starts + STEM_BYTES),
    )
    pieces = Words(words.data, starts, ends, lengths_to_offsets(n_pieces)[words.bounds])
    return pieces, (splitmix64(pieces.hashes() + is_suffix.view(np.uint64)) >> 32).view(
        np.int64
    )


def bigram_keys(histories: np.ndarray, pieces: np.ndarray) -> np.ndarray:
    """Pack each piece id and the preceding piece id into one 64-bit key."""
    return (pieces << 32) | histories


@dataclass(frozen=True)
class InMemoryTerms:
    """In-memory lookup table with sorted keys and term values for each term kind.

    Each `terms` array has one row per class and a trailing column of zeros for missing keys.
    """

    keys: Sequence[np.ndarray]
    terms: Sequence[np.ndarray]

    @classmethod
    def of(cls, table: pa.Table) -> Self:
        """Build the lookup arrays from an Arrow table of terms."""
        kinds = [
            table.filter(pc.field("kind") == kind).sort_by("key") for kind in TERM_KINDS
        ]
        terms = [
            np.stack([np.append(rows[name], 0.0) for name in CLASSES]) for rows in kinds
        ]
        return cls([rows["key"].to_numpy() for rows in kinds], terms)

    def sums(self, texts: pa.Array) -> pa.RecordBatch:
        """Return each text's piece count and the per-class sum of its in-memory terms."""
        pieces, keys = _compute_term_keys(texts)
        terms = sum(
            self.terms[kind].take(self._slots(kind, keys[kind]), axis=1)
            for kind in TERM_KINDS
        )
        rows = pieces.rows
        sums = [np.bincount(rows, values, len(texts)).astype(float) for values in terms]
        return pa.record_batch([pieces.counts, *sums], names=["n_pieces", *CLASSES])

    def missed(self, batch: pa.RecordBatch, kinds: Sequence[int]) -> pa.RecordBatch:
        """Return `doc_id`, `kind` and `key` for each in-memory lookup miss of the given kinds."""
        pieces, keys = _compute_term_keys(batch["text"])
        doc_ids = batch["doc_id"].to_numpy()[pieces.rows]
        misses = []
        for kind in kinds:
            miss_idx = np.flatnonzero(
                self._slots(kind, keys[kind]) == len(self.keys[kind])
            )
            misses.append(
                [doc_ids[miss_idx], np.full_like(miss_idx, kind), keys[kind][miss_idx]]
            )
        return pa.record_batch(list(np.hstack(misses)), names=["doc_id", "kind", "key"])

    def _slots(self, kind: int, lookup_keys: np.ndarray) -> np.ndarray:
        encoded = pa.array(lookup_keys).dictionary_encode()
        return lookup_indices(self.keys[kind], encoded.dictionary.to_numpy())[
            encoded.indices.to_numpy()
        ]


@dataclass(frozen=True)
class ClassModels:
    """Per-class language models, with `terms` split into `held` (in memory) and `rare` (joined).

    `terms` has `kind`, `key` and one column per class. Unigram terms are relative to `unseen`, each
    class's log probability of an out-of-vocabulary piece.
    """

    unseen: Sequence[float]
    terms: DataFrame
    held: InMemoryTerms
    rare: DataFrame
    rare_kinds: Sequence[int]

    @classmethod
    def estimate(
        cls, pieces: DataFrame, bigrams: DataFrame, max_in_memory: int
    ) -> Self:
        """Fit the models from the counts of all pieces and of the discriminative bigrams."""
        unigram, unseen = _unigram(pieces)
        terms = Workspace("terms").keep(
            _compute_log_prob_terms(unigram, unseen, bigrams)
        )
        # A tier combines a term kind with a log2 count bucket, so at most 192 rows are collected.
        tiers = sorted(terms.groupBy("tier", "kind").count().collect(), reverse=True)
        cumulative_sizes = accumulate(tier["count"] for tier in tiers)
        rare_tiers = [
            tier
            for tier, size in zip(tiers, cumulative_sizes, strict=True)
            if size > max_in_memory
        ]
        is_rare = col("tier").isin([tier["tier"] for tier in rare_tiers])
        in_memory = InMemoryTerms.of(terms.filter(~is_rare).drop("tier").toArrow())
        rare_kinds = sorted({tier["kind"] for tier in rare_tiers})
        return cls(
            np.log(unseen).tolist(), terms, in_memory, terms.filter(is_rare), rare_kinds
        )

    def log_likelihoods(self, texts: DataFrame) -> DataFrame:
        """Return each document's mean log probability per piece by class; null without words."""
        in_memory = self.held
        columns = ["n_pieces", *CLASSES]
        join_keys = ["kind", "key"]

        def sum_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
            return in_memory.sums(batch["text"]).append_column(
                "doc_id", batch["doc_id"]
            )

        sums = map_texts(texts, sum_terms, f"{_SUMS_SCHEMA}, doc_id long")
        if self.rare_kinds:
            find_misses = partial(in_memory.missed, kinds=self.rare_kinds)
            misses = map_texts(texts, find_misses, "doc_id long, kind long, key long")
            rare_matches = lookup_join(
                prefilter_by_bitmap(misses, self.rare, join_keys),
                self.rare,
                join_keys,
                "inner",
            )
            totals = [F.sum(column).alias(column) for column in columns]
            sums = union_by_name([sums, rare_matches]).groupBy("doc_id").agg(*totals)
        return sums.select("doc_id", *self._means(struct(*columns)))

    def held_likelihoods(self) -> list[Column]:
        """Return the log likelihoods as expressions on `text`, for models with no rare terms."""
        in_memory = self.held
        return self._means(
            apply_text_udf(
                lambda texts: in_memory.sums(texts).to_struct_array(), _SUMS_SCHEMA
            )
        )

    def _means(self, sums: Column) -> list[Column]:
        return [
            (unseen + try_divide(sums[name], sums["n_pieces"])).alias(name)
            for name, unseen in zip(CLASSES, self.unseen, strict=True)
        ]


def _compute_term_keys(texts: pa.Array) -> tuple[Words, list[np.ndarray]]:
    pieces, ids = word_pieces(texts)
    histories = pieces.previous(ids)
    return pieces, [ids, histories, bigram_keys(histories, ids)]


def _unigram(pieces: DataFrame) -> tuple[DataFrame, list[float]]:
    """Compute per-class continuation probabilities for each piece and for an unseen piece.

    One pseudocount each keeps the discriminative and non-discriminative pieces above 0. The mass
    discounted from the pooled counts is split across V + 1 unseen pieces, for vocabulary size V.
    """
    discriminative = col("telling")
    contexts = [col(f"{name}_contexts") for name in CLASSES]
    pooled_count = contexts[0] + contexts[1] - DISCOUNT
    class_counts = [
        when(discriminative & (count > 0), count - DISCOUNT).otherwise(0)
        for count in contexts
    ]
    residual_mass = [
        F.sum(count - class_count)
        for count, class_count in zip(contexts, class_counts, strict=True)
    ]
    totals = np.zeros((2, 4))
    totals_df = pieces.groupBy(discriminative).agg(
        F.count("*"), F.sum(pooled_count), *residual_mass
    )
    for is_discriminative, *sums in totals_df.collect():
        totals[int(is_discriminative)] = sums
    vocab_size = totals[:, 0].sum()
    unseen_mass = DISCOUNT * vocab_size + 1
    # Per-class weight of one pooled count, for non-discriminative and for discriminative pieces.
    weights = (totals[:, 2:].T + 1) / np.maximum(
        totals[:, 1] + [unseen_mass, 0], 1 - DISCOUNT
    )
    class_totals = (
        np.array([total or 0 for total in pieces.select(*map(F.sum, contexts)).first()])
        + 2
    )
    probs = {
        f"{name}_unigram": (
            class_count
            + pooled_count * when(discriminative, weight[1]).otherwise(weight[0])
        )
        / total
        for name, class_count, weight, total in zip(
            CLASSES, class_counts, weights.tolist(), class_totals.tolist(), strict=True
        )
    }
    return (
        pieces.withColumns(probs),
        (weights[:, 0] * unseen_mass / (vocab_size + 1) / class_totals).tolist(),
    )


def _compute_log_prob_terms(
    unigram: DataFrame, unseen: Sequence[float], bigrams: DataFrame
) -> DataFrame:
    """Decompose `log(direct + backoff * unigram)` into additive terms, relative to `unseen`.

    `direct` is a bigram's discounted probability given its history; `backoff` is the leftover mass.
    """

    def per_class(expression: str, alias: str = "{0}") -> list[Column]:
        return [
            expr(expression.format(name)).alias(alias.format(name)) for name in CLASSES
        ]

    def select_terms(
        df: DataFrame, kind: int, key: Column, terms: Sequence[Column]
    ) -> DataFrame:
        tier = 64 * kind + floor(log2(col("ordinary_count") + col("toxic_count")))
        terms_df = df.select(lit(kind).cast("long"), key, tier, *terms)
        return terms_df.toDF("kind", "key", "tier", *CLASSES)

    totals = unigram.select(
        col("piece").alias("history"), *per_class("{0}_count", "{0}_total")
    )
    discounted = f"greatest({{0}}_count - {DISCOUNT}d, 0) / greatest({{0}}_total, 1)"
    direct = bigrams.join(totals, "history").select(
        "*", *per_class(discounted, "{0}_direct")
    )
    backoff = direct.groupBy("history").agg(
        *per_class("1 - sum({0}_direct)", "{0}_backoff")
    )
    histories = unigram.join(backoff.withColumnRenamed("history", "piece"), "piece")
    unigram_probs = unigram.select("piece", *[f"{name}_unigram" for name in CLASSES])
    bigram_probs = lookup_join(direct, backoff, ["history"], "inner").join(
        unigram_probs, "piece"
    )

    unigram_terms = [
        log(col(f"{name}_unigram") / unseen_prob)
        for name, unseen_prob in zip(CLASSES, unseen, strict=True)
    ]
    bigram_terms = per_class("log1p({0}_direct / ({0}_backoff * {0}_unigram))")
    return union_by_name(
        [
            select_terms(unigram, PIECE, col("piece"), unigram_terms),
            select_terms(
                histories, HISTORY, col("piece"), per_class("ln({0}_backoff)")
            ),
            select_terms(
                bigram_probs,
                BIGRAM,
                shiftleft("piece", 32).bitwiseOR(col("history")),
                bigram_terms,
            ),
        ]
    )
