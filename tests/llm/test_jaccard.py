"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction

import numpy as np
import pytest

from orderlake.llm import jaccard
from orderlake.llm.jaccard import jaccard_components, jaccard_join
from orderlake.llm.token_groups import TokenSetGroup, find_similar_pairs
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_words,
    words_of,
)
from tests.support import collect_sorted_rows


def brute_force_jaccard(
    texts: list[str | None], threshold_pct: int, width: int
) -> list[tuple]:
    shingle_sets = [
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }
        for words in (
            words_of((text or "").encode().lower().decode()) for text in texts
        )
    ]
    neighbors = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if i != j and a and 100 * len(a & b) >= threshold_pct * len(a | b)
        ]
        for i, a in enumerate(shingle_sets)
    ]
    component_ids = list(range(len(shingle_sets)))
    for _ in shingle_sets:
        component_ids = [
            min(component_ids[j] for j in [i, *adjacent])
            for i, adjacent in enumerate(neighbors)
        ]
    return [
        (i, len(shingle_sets[i]), component_ids[i], len(neighbors[i]))
        for i in range(len(shingle_sets))
    ]


@pytest.mark.parametrize(
    ("percent", "width", "max_members"), [(80, 5, 512), (80, 5, 3), (50, 2, 7)]
)
def test_components_and_link_counts_match_brute_force(
    spark, percent, width, max_members
):
    rng = random.Random(max_members)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "é", "É"]
    boilerplate, revision = generate_words(rng, 60), generate_words(rng, 90)
    for length in (8, 40, 100, 100, 400):
        original = generate_words(rng, length) + boilerplate[: rng.choice([0, 20])]
        texts += [
            " ".join(replace_random_words(rng, original, rng.randrange(4)))
            for _ in range(25)
        ]
    texts += [
        " ".join(boilerplate + generate_words(rng, rng.randrange(25)))
        for _ in range(30)
    ]
    texts += [
        "\n".join(revision := replace_random_words(rng, revision, 1)).upper()
        for _ in range(25)
    ]
    rng.shuffle(texts)
    args = documents(spark, texts), percent / 100, width, max_members
    expected = brute_force_jaccard(texts, percent, width)
    assert collect_sorted_rows(jaccard_join(*args)) == expected
    assert collect_sorted_rows(jaccard_components(*args)) == [
        row[:3] for row in expected
    ]


def test_large_cluster_avoids_comparing_all_group_pairs(spark, monkeypatch):
    rng = random.Random(1)
    input_counts = []
    original_links = jaccard._links

    def spy_links(groups, pairs, threshold):
        input_counts.append((groups.count(), pairs.count()))
        return original_links(groups, pairs, threshold)

    monkeypatch.setattr(jaccard, "_links", spy_links)
    original = generate_words(rng, 200)
    docs = documents(
        spark, [" ".join(replace_random_words(rng, original, 1)) for _ in range(1000)]
    )
    assert {
        row.component_id for row in jaccard_components(docs, max_members=5).collect()
    } == {0}
    assert all(
        n_groups >= 190 and n_pairs < 8 * n_groups for n_groups, n_pairs in input_counts
    )


def test_similarity_threshold_is_inclusive(spark):
    texts = ["a b c d e f g h", "a b c d e f g h i", "j k l m n o p", "j k l m n o p q"]
    assert collect_sorted_rows(jaccard_join(documents(spark, texts))) == [
        (0, 4, 0, 1),
        (1, 5, 0, 1),
        (2, 3, 2, 0),
        (3, 4, 3, 0),
    ]


def test_prunes_group_with_low_union_overlap_without_reading_bitmap():
    one, ten = np.array([1]), np.array([10])
    queries = TokenSetGroup(
        one, ten, one, np.arange(10), np.packbits(np.ones((1, 10), bool), axis=1)
    )
    group_without_bitmap = TokenSetGroup(2 * one, ten, one, np.arange(2, 12), bits=None)
    assert not find_similar_pairs(queries, group_without_bitmap, Fraction(4, 5)).any()
