"""Tests for benchmark decontamination, checked against brute-force sliding-window scoring."""

import random
from collections import Counter

import pytest

from orderlake.llm.decontamination import (
    MatchConfig,
    build_contamination_report,
    drop_contaminated,
    find_leaks,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_words,
)
from tests.support import create_df, collect_sorted_rows


def weighted_shingles(words: list[str]) -> Counter:
    weights = Counter()
    for start in range(len(words) - 4):
        shingle = tuple(words[start : start + 5])
        weights[shingle] += min(max(len("".join(shingle).encode()) // 8, 1), 4)
    return weights


def best_similarity(doc: list[str], item: list[str]) -> float:
    item_shingles = weighted_shingles(item)
    if not item_shingles & weighted_shingles(doc):
        return 0
    starts = range(max(len(doc) - len(item), 0) + 1)
    windows = [weighted_shingles(doc[start : start + len(item)]) for start in starts]
    return max(
        (window & item_shingles).total() / (window | item_shingles).total()
        for window in windows
    )


def collect_leaks(
    spark, docs: list[list[str]], items: list[list[str]], **config
) -> dict:
    benchmark = create_df(
        spark, "item_id long, text string", list(enumerate(map(" ".join, items)))
    )
    leaks = find_leaks(
        documents(spark, map(" ".join, docs)), benchmark, MatchConfig(**config)
    )
    return {(row.doc_id, row.item_id): row for row in leaks.collect()}


@pytest.mark.parametrize("block_chars", [2**19, 9000])
def test_finds_exact_matches_of_any_length_at_any_offset(spark, block_chars):
    rng = random.Random(1)
    items = [
        [f"q{length}", *generate_words(rng, length - 1)]
        for length in [*range(1, 90), 700]
    ]
    offsets = [rng.randrange(30) for _ in items]
    docs = [
        generate_words(rng, n) + item + generate_words(rng, n % 3)
        for n, item in zip(offsets, items, strict=True)
    ]
    leaks = collect_leaks(spark, docs, items, block_chars=block_chars)
    assert {pair: (leak.similarity, leak.start) for pair, leak in leaks.items()} == {
        (i, i): (1, start) for i, start in enumerate(offsets)
    }


def test_finds_edited_and_truncated_items_with_exact_similarity(spark):
    rng = random.Random(2)
    items = [generate_words(rng, rng.randint(25, 110)) for _ in range(20)]
    docs = [
        generate_words(rng, rng.choice([0, 15]))
        + replace_random_words(rng, item, rng.randrange(3))[rng.randrange(6) :]
        for item in items * 8
    ]
    scores = {
        (n, n % 20): best_similarity(doc, items[n % 20]) for n, doc in enumerate(docs)
    }
    similar_pairs = {pair for pair, score in scores.items() if score >= 0.8}
    leaks = collect_leaks(spark, docs, items)
    assert 40 < len(similar_pairs) < 140
    assert leaks.keys() <= similar_pairs and len(leaks) >= 0.97 * len(similar_pairs)
    assert all(
        leak.similarity == pytest.approx(scores[pair]) for pair, leak in leaks.items()
    )


def test_matching_ignores_case_punctuation_and_empty_items(spark):
    question = "Which of these is the heaviest élan?"
    items = [
        (1, question),
        (1, question),
        (2, question),
        (None, "no id"),
        (3, None),
        (4, "?!"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "Q: WHICH of these\n is the *heaviest* Élan",
        "with no id",
    ]
    report = build_contamination_report(
        documents(spark, texts), create_df(spark, "item_id int, text string", items)
    )
    clean_rows = [(doc_id, False, [], 0) for doc_id in range(9)]
    assert collect_sorted_rows(report) == [
        *clean_rows,
        (9, True, [1, 2], 1),
        (10, True, [], 1),
    ]


@pytest.mark.parametrize("block_chars", [1, 100])
def test_drops_contaminated_documents_across_all_benchmark_blocks(spark, block_chars):
    benchmark = create_df(
        spark, "item_id long, text string", [(1, "first item"), (2, "second item")]
    )
    docs = documents(spark, ["a first item", "a second item", "a third item", None])
    clean_docs = drop_contaminated(
        docs, benchmark, MatchConfig(block_chars=block_chars)
    )
    assert collect_sorted_rows(clean_docs) == [(2, "a third item"), (3, None)]
