"""Test block-based exact deduplication against grouping by the full text."""

import hashlib
import random
from collections import defaultdict

import pytest

from orderlake.llm.exact import drop_exact_duplicates, exact_duplicates
from tests.llm.texts import EDGE_CASE_TEXTS, documents, words_of
from tests.support import collect_sorted_rows


@pytest.mark.parametrize(
    ("block_bytes", "odd"), [(1, EDGE_CASE_TEXTS[:7]), (3, []), (1024, EDGE_CASE_TEXTS)]
)
def test_identities_match_iff_texts_match_ignoring_whitespace(spark, block_bytes, odd):
    rng = random.Random(block_bytes)
    texts = 2 * odd + [
        "".join(rng.choices("aaaé \n", k=rng.randrange(14))) for _ in range(400)
    ]
    normalized_texts = ["".join(words_of(text)) for text in texts]
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[normalized_texts[doc_id]].append((-len(text or ""), doc_id))

    rows = (
        exact_duplicates(documents(spark, texts), block_bytes)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.keep_id, row.group_size, row.text_sha256) for row in rows] == [
        (
            min(groups[text])[1],
            len(groups[text]),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text in normalized_texts
    ]
    assert (
        sum(row.kept for row in rows)
        == len({row.identity for row in rows})
        == len(groups)
    )


def test_identities_do_not_depend_on_partitioning(spark, settings):
    docs = documents(spark, ["abcd", "ab cd", "cdab", "cd ab", "ab", "x"])
    expected = exact_duplicates(docs, block_bytes=2).orderBy("doc_id").collect()
    settings(
        {"spark.sql.shuffle.partitions": "7", "spark.sql.adaptive.enabled": "false"}
    )
    assert (
        exact_duplicates(docs.coalesce(1), block_bytes=2).orderBy("doc_id").collect()
        == expected
    )


def test_deduplication_keeps_longest_original_text(spark):
    docs = documents(spark, ["ab", "a b", "a\nb", "c"])
    assert collect_sorted_rows(drop_exact_duplicates(docs)) == [(1, "a b"), (3, "c")]
