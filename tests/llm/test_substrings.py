"""Test substring deduplication against a brute-force sliding-window scan."""

import random
from functools import partial

import pytest

from orderlake.llm.parcels import Parcels
from orderlake.llm.substrings import find_longest_repeats, remove_repeats
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_words, words_of
from tests.support import collect_sorted_rows


def brute_force_substring_dedup(
    texts: list[str | None], window: int
) -> list[list[str]]:
    seen, deduplicated = set(), []
    for words in map(words_of, texts):
        removed_positions = set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        deduplicated.append(
            [word for i, word in enumerate(words) if i not in removed_positions]
        )
    return deduplicated


@pytest.mark.parametrize(
    ("window", "seed", "fan_out"), [(20, 5, 9), (13, 2, 2), (3, 5, 9)]
)
def test_substring_deduplication_matches_brute_force(
    spark, monkeypatch, window, seed, fan_out
):
    monkeypatch.setattr("orderlake.llm.occurrences.BUCKET_TEXT_BYTES", 2000)
    monkeypatch.setattr(
        "orderlake.llm.occurrences.Parcels", partial(Parcels, max_fan_out=fan_out)
    )
    rng = random.Random(window)
    passages = [
        generate_words(rng, length) for length in (window - 1, window, window + 1, 70)
    ]
    texts = [*EDGE_CASE_TEXTS, *(" ".join(rng.choices("ab", k=300)) for _ in range(6))]
    for _ in range(40):
        parts = [
            rng.choice([*passages, generate_words(rng, 9)])
            for _ in range(rng.randrange(4))
        ]
        texts.append(rng.choice([" ", "\n", " \t"]).join(sum(parts, [])))
    actual = collect_sorted_rows(remove_repeats(documents(spark, texts), window, seed))
    expected = brute_force_substring_dedup(texts, window)
    assert [words_of(row[4]) for row in actual] == expected
    assert [row[1] for row in actual] == [len(words_of(text)) for text in texts]
    assert [row[1] - row[2] for row in actual] == list(map(len, expected))


def test_preserves_formatting_around_removed_spans(spark):
    texts = ["a b c", "  é\n\na  b\tc y\nz a b c\n", "A b c"]
    assert collect_sorted_rows(remove_repeats(documents(spark, texts), window=3)) == [
        (0, 3, 0, [], "a b c"),
        (1, 9, 6, [1, 4, 6, 9], "  é\n\ny\nz "),
        (2, 3, 0, [], "A b c"),
    ]


def test_window_doubles_until_no_repeats_remain(spark):
    words = [f"w{i}" for i in range(100)]
    texts = [" ".join(part) for part in (words, words[50:95], words[:19], words[20:24])]
    assert collect_sorted_rows(find_longest_repeats(documents(spark, texts))) == [
        (0, 40),
        (1, 40),
        (2, 10),
        (3, 0),
    ]
