"""Test line deduplication against a dictionary-based reference implementation."""

import random
from collections import defaultdict

import pytest

from orderlake.llm.lines import apply_bitmaps, keep_bitmaps
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_words
from tests.support import collect_sorted_rows

NOTICE = "All rights are reserved"


@pytest.mark.parametrize(("min_docs", "keeper"), [(3, max), (2, min)])
def test_deduplicates_lines_across_partition_and_batch_boundaries(
    spark, settings, min_docs, keeper
):
    settings(
        {
            "spark.sql.shuffle.partitions": "23",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "4",
        }
    )
    rng = random.Random(min_docs)
    line_pool = [" ".join(generate_words(rng, rng.randint(2, 7))) for _ in range(120)]
    line_pool += [
        NOTICE,
        f"\t{NOTICE.upper()} \r",
        "é" * 19,
        "é" * 20,
        "É" * 20,
        "",
    ] * 12
    texts = EDGE_CASE_TEXTS + [
        "\n".join(rng.choices(line_pool, k=rng.randrange(12))) for _ in range(90)
    ]

    def normalize(line: str) -> str:
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in enumerate(texts):
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)

    def should_keep(line: str, doc_id: int) -> bool:
        doc_ids = doc_ids_by_line[normalize(line)]
        return (
            len(normalize(line)) < 20
            or len(doc_ids) < min_docs
            or doc_id == keeper(doc_ids)
        )

    docs = documents(spark, texts)
    bitmaps = keep_bitmaps(docs, min_docs=min_docs, keep_largest=keeper is max)
    assert collect_sorted_rows(apply_bitmaps(docs, bitmaps)) == [
        (
            doc_id,
            text
            and "\n".join(
                line for line in text.split("\n") if should_keep(line, doc_id)
            ),
        )
        for doc_id, text in enumerate(texts)
    ]


def test_bitmaps_are_run_length_encoded_and_canonical_doc_keeps_all_copies(spark):
    texts = [
        NOTICE,
        f"a\nb\n{NOTICE}\n{NOTICE}\nc",
        f"{NOTICE}\n" * 20_000,
        None,
        f"{NOTICE}\n{NOTICE}",
    ]
    assert collect_sorted_rows(keep_bitmaps(documents(spark, texts))) == [
        (0, 1, 1, [0, 1, 0]),
        (1, 5, 2, [2, 2, 1]),
        (2, 20_001, 20_000, [0, 20_000, 1]),
        (3, 1, 0, [1]),
        (4, 2, 0, [2]),
    ]
