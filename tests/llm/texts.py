"""Helpers for building small synthetic test corpora."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "ONE\n",
    "É 日本語 😀 x",
    "a\x00 a",
    "x" * 5000,
    "z " * 3000,
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a three-partition DataFrame of the texts with sequential IDs starting at 0."""
    return create_df(
        spark, "doc_id long, text string", list(enumerate(texts))
    ).repartition(3, "doc_id")


def generate_words(rng: random.Random, n_words: int) -> list[str]:
    """Generate random words of one to four syllables. Shorter words recur more often."""
    syllables = "ba do fi gu ke la mi no pu ra sé ti".split()
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def replace_random_words(
    rng: random.Random, words: list[str], n_edits: int
) -> list[str]:
    """Return a copy of `words` with new words at `n_edits` random positions."""
    positions = set(rng.sample(range(len(words)), n_edits))
    return [
        f"new{rng.getrandbits(20)}" if i in positions else word
        for i, word in enumerate(words)
    ]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
