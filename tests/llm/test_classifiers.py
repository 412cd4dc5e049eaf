"""Tests for toxicity and quality classifiers, including held-out accuracy. Insults are made up."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from orderlake.llm.corpus import resolve_labels, join_labels, read_table
from orderlake.llm.jobs import quality_scores, toxicity_scores
from orderlake.llm.kneser_ney import (
    BIGRAM,
    HISTORY,
    TERM_KINDS,
    PIECE,
    bigram_keys,
    word_pieces,
)
from orderlake.llm.quality import TrainingConfig, score_quality, train_quality
from orderlake.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_words
from tests.support import assert_same_rows, create_df, collect_sorted_rows


def held_out_accuracy(spark, samples, job, label_col: str) -> dict[tuple, float]:
    """Return held-out accuracy by (quality, toxic) label, where None marks a rollup total."""
    data_dir = str(samples / "sf0.1")
    labels = read_table(spark, data_dir, "labels")
    predictions = job(spark, data_dir).filter("held_out").join(labels, "doc_id")
    evaluated = predictions.withColumn(
        "right", (col("predicted") == col(label_col)).cast("int")
    )
    return {
        row[:2]: row[2]
        for row in collect_sorted_rows(
            evaluated.rollup("quality", "toxic").avg("right")
        )
    }


def test_quality_accuracy_on_held_out_documents(spark, samples):
    accuracy = held_out_accuracy(spark, samples, quality_scores, "quality")
    assert min(accuracy[0, None], accuracy[1, None]) > 0.97


def test_toxicity_accuracy_on_held_out_documents(spark, samples):
    accuracy = held_out_accuracy(spark, samples, toxicity_scores, "toxic")
    # About half of the garbled texts that are labelled toxic have no toxic word left in them.
    assert accuracy[0, 1] > 0.5
    assert min(accuracy[case] for case in [(1, 1), (1, 0), (0, 0), (None, None)]) > 0.99


@pytest.fixture(scope="module")
def rude_corpus(spark):
    """Build a corpus whose toxic texts have a toxic word variant or an order-sensitive bigram."""
    rng, texts = random.Random(3), []
    for doc_id in range(300):
        words = generate_words(rng, 80)
        toxic_words = rng.choice(
            [["zorgleb" + rng.choice(["ish", "ed", "s"])], ["go", "rot"]]
        )
        for pos in (10, 40, 70):
            words[pos:pos] = ["rot", "go"] if doc_id % 4 else toxic_words
        texts.append(" ".join(words))
    labels = create_df(
        spark, "doc_id long, toxic int", [(n, int(n % 4 == 0)) for n in range(300)]
    )
    return documents(spark, texts), labels


@pytest.fixture(scope="module")
def toxicity_model(rude_corpus):
    return train_toxicity(*rude_corpus)


def test_toxicity_accounts_for_unseen_inflections_and_word_order(spark, toxicity_model):
    filler = " ".join(generate_words(random.Random(4), 25))
    texts = [
        f"{filler} {suffix}"
        for suffix in ("Zorglebing!", "go rot", "rot go", "unheard-of")
    ]
    scores = collect_sorted_rows(
        score_toxicity(documents(spark, texts), toxicity_model)
    )
    assert [score >= 0.5 for _, score, _, _ in scores] == [True, True, False, False]
    assert [toxic > non_toxic for _, _, toxic, non_toxic in scores] == [
        True,
        True,
        False,
        False,
    ]


def train_model(spark, texts: list[list[str]]):
    """Train a toxicity model with every tenth text labelled toxic."""
    labels = [(n, int(n % 10 == 0)) for n in range(len(texts))]
    docs = documents(spark, map(" ".join, texts))
    return train_toxicity(docs, create_df(spark, "doc_id long, toxic int", labels))


def has_bigram(model, phrase: str) -> bool:
    _, ids = word_pieces(pa.array([phrase]))
    return bigram_keys(ids[:1], ids[1:]).item() in model.models.held.keys[BIGRAM]


@pytest.mark.parametrize("n_texts", [300, 30_000])
def test_learns_toxic_terms_also_seen_in_non_toxic_texts_at_any_corpus_size(
    spark, n_texts
):
    rng, texts = random.Random(6), []
    for n in range(n_texts):
        phrase = "go rot" if n % 20 == 0 or n % 100 == 1 else "rot go"
        word = "zorg" if n % 20 == 10 or n % 100 == 2 else "ba"
        texts.append(
            [
                *generate_words(rng, 8),
                phrase,
                *generate_words(rng, 8),
                word,
                *generate_words(rng, 4),
            ]
        )
    model = train_model(spark, texts)
    filler = " ".join(generate_words(rng, 20))
    docs = documents(
        spark, [f"{filler} {suffix}" for suffix in ("go rot", "zorg", "rot go")]
    )
    scores = collect_sorted_rows(score_toxicity(docs, model))
    assert has_bigram(model, "go rot")
    assert [toxic > non_toxic for _, _, toxic, non_toxic in scores] == [
        True,
        True,
        False,
    ]
    assert scores[0][1] >= 0.5 > scores[2][1]


def test_learns_majority_class_bigrams_but_ignores_duplicates_and_repetition(spark):
    rng = random.Random(7)
    texts = [
        [*generate_words(rng, 20), "thank you" if n % 10 else "you thank"]
        for n in range(2000)
    ]
    for words in texts[1900:]:
        words.insert(10, "as usual")
    texts[:1000:10] = [["one text", "many times", "as usual"]] * 100
    texts[1000] = [
        word for context in generate_words(rng, 40) for word in (context, "la la")
    ]
    model = train_model(spark, texts)
    phrases = ["thank you", "you thank", "many times", "as usual", "la la"]
    assert [phrase for phrase in phrases if has_bigram(model, phrase)] == phrases[:2]


def test_language_models_are_valid_probability_distributions(toxicity_model):
    models = toxicity_model.models
    factors = {kind: {} for kind in TERM_KINDS}
    for term in models.terms.collect():
        factors[term.kind][term.key % 2**64] = np.exp([term.ordinary, term.toxic])
    n_unseen = len(factors[PIECE]) + 1
    assert all(factors.values())
    for history, backoff in [(0, 1), *factors[HISTORY].items()]:
        vocab_factors = [
            unigram_factor * factors[BIGRAM].get(token_id << 32 | history, 1)
            for token_id, unigram_factor in factors[PIECE].items()
        ]
        probs = (
            np.exp(models.unseen)
            * backoff
            * np.vstack([vocab_factors, np.ones((n_unseen, 2))])
        )
        assert probs.min() > 0 and probs.sum(axis=0) == pytest.approx([1, 1])


@pytest.mark.parametrize(
    ("max_held", "rare_kinds"), [(0, list(TERM_KINDS)), (200, [PIECE])]
)
def test_scores_are_independent_of_in_memory_term_limit(
    spark, rude_corpus, toxicity_model, max_held, rare_kinds
):
    model = train_toxicity(*rude_corpus, max_held=max_held)
    assert model.models.rare_kinds == rare_kinds
    assert sum(map(len, model.models.held.keys)) <= max_held
    texts = [row.text for row in rude_corpus[0].collect()] + EDGE_CASE_TEXTS
    docs = documents(spark, texts).withColumn("score", lit("kept as it is"))
    assert_same_rows(score_toxicity(docs, model), score_toxicity(docs, toxicity_model))
    non_toxic_docs = drop_toxic(docs, toxicity_model).toArrow()
    assert non_toxic_docs.num_rows == 225 + len(EDGE_CASE_TEXTS)
    assert_same_rows(drop_toxic(docs, model), non_toxic_docs)


def test_texts_without_words_score_the_toxic_class_prior(spark, toxicity_model):
    scores = collect_sorted_rows(
        score_toxicity(documents(spark, EDGE_CASE_TEXTS), toxicity_model)
    )
    assert [row[1:] for row in scores[:3]] == [(0.25, None, None)] * 3
    assert all(0 <= row[1] < 0.5 for row in scores)


def test_quality_model_is_sparse_and_independent_of_partitioning(spark):
    rng = random.Random(5)
    formatters = [
        " ".join,
        lambda words: "!! ".join(words).upper(),
        " ".join,
        lambda words: f"{words[0]} " * 40,
    ]
    texts = [formatters[doc_id % 4](generate_words(rng, 60)) for doc_id in range(240)]
    labels = create_df(
        spark, "doc_id long, quality int", [(n, 1 - n % 2) for n in range(160)]
    )
    docs = documents(spark, texts + EDGE_CASE_TEXTS)
    config = TrainingConfig(max_examples=120, epochs=2)
    model, coalesced_model = (
        train_quality(df, labels, config) for df in (docs, docs.coalesce(1))
    )
    assert np.array_equal(model.weights, coalesced_model.weights)
    assert (
        0
        < len(model.features)
        < len({word for text in texts for word in text.split()}) / 2
    )
    scores = [score for _, score in collect_sorted_rows(score_quality(docs, model))]
    assert [score >= 0.5 for score in scores[160:240]] == [True, False] * 40
    assert all(0 <= score <= 1 for score in scores)


@pytest.mark.parametrize(
    ("labels", "toxicity"), [([], 0), ([(3, 0), (4, None)], 0), ([(3, 0), (3, 1)], 1)]
)
def test_scores_are_constant_when_a_class_is_missing(spark, labels, toxicity):
    docs = documents(spark, EDGE_CASE_TEXTS)
    model = train_toxicity(
        docs, create_df(spark, "doc_id long, toxic int", [*labels, (None, 1), (99, 1)])
    )
    assert {row.score for row in score_toxicity(docs, model).collect()} == {toxicity}


@pytest.mark.parametrize("limit", [0, 10])
def test_joins_labels_with_and_without_broadcast(spark, monkeypatch, limit):
    monkeypatch.setattr("orderlake.llm.corpus.MAX_BROADCAST_LABELS", limit)
    labels = create_df(
        spark, "doc_id int, toxic int", [(0, 0), (1, None), (2, 0), (2, 1), (9, 1)]
    )
    examples = join_labels(documents(spark, "abc"), resolve_labels(labels, "toxic"))
    assert collect_sorted_rows(examples) == [(0, "a", False), (2, "c", True)]
