"""Test every operator on empty input, null IDs, duplicate rows and conflicting column names."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, create_map, lit

from orderlake.llm.chat import format_chats
from orderlake.llm.decontamination import build_contamination_report
from orderlake.llm.exact import exact_duplicates
from orderlake.llm.html_templates import extract_main_text
from orderlake.llm.jaccard import jaccard_join
from orderlake.llm.lines import keep_bitmaps
from orderlake.llm.mixing import MixConfig, mix_sources
from orderlake.llm.quality import score_quality, train_quality
from orderlake.llm.substrings import remove_repeats
from orderlake.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.texts import EDGE_CASE_TEXTS
from tests.support import create_df

CONFLICTING_COLUMNS = "row count label score tokens name host position offset leaf cuts keep_runs a.b".split()


def make_labels(docs: DataFrame) -> DataFrame:
    return docs.selectExpr("doc_id", "doc_id % 2 AS toxic", "doc_id % 2 AS quality")


def as_pages(docs: DataFrame) -> DataFrame:
    return docs.withColumns(
        {"page_id": docs.doc_id, "url": lit("//a.example"), "html": docs.text}
    )


def as_turns(docs: DataFrame) -> DataFrame:
    turn_columns = {
        "conv_id": col("doc_id") % 2,
        "turn": col("doc_id"),
        "role": lit("assistant"),
    }
    return docs.dropDuplicates(["doc_id"]).withColumns(turn_columns)


OPERATORS = {
    "jaccard": jaccard_join,
    "toxicity": lambda docs: score_toxicity(
        docs, train_toxicity(docs, make_labels(docs))
    ),
    "mixing": lambda docs: mix_sources(docs, MixConfig(levels=["source"])),
    "html": lambda docs: extract_main_text(as_pages(docs)),
    "quality": lambda docs: score_quality(docs, train_quality(docs, make_labels(docs))),
    "leaks": lambda docs: build_contamination_report(
        docs, docs.withColumnRenamed("doc_id", "item_id").dropna(subset="item_id")
    ),
    "substrings": remove_repeats,
    "lines": keep_bitmaps,
    "chat": lambda docs: format_chats(as_turns(docs)),
    "exact": exact_duplicates,
}


@pytest.fixture(scope="module")
def results(spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Run every operator on every input concurrently, since tiny jobs mostly spend time waiting."""
    schema = "doc_id long, text string, source string"
    rows = [(doc_id, text, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    dirty_df = create_df(
        spark, schema, [*rows, *rows[3:], (None, "one", "s"), (None, None, None)]
    )
    inputs = {
        "plain": create_df(spark, schema, rows),
        "odd": dirty_df.withColumns(
            dict.fromkeys(CONFLICTING_COLUMNS, create_map(lit(1), lit(2)))
        ),
        "empty": create_df(spark, schema, []),
    }
    with ThreadPoolExecutor(4) as pool:
        yield {
            (name, input_name): pool.submit(
                lambda func, docs: func(docs).toArrow(), operator, docs
            )
            for name, operator in OPERATORS.items()
            for input_name, docs in inputs.items()
        }


@pytest.mark.parametrize("name", OPERATORS)
def test_ignores_null_ids_duplicate_rows_and_extra_columns(results, name):
    expected, actual = (
        sorted(map(str, results[name, input_name].result().to_pylist()))
        for input_name in ("plain", "odd")
    )
    assert expected and actual == expected


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_result_with_same_columns(results, name):
    baseline, empty = (
        results[name, input_name].result() for input_name in ("plain", "empty")
    )
    assert (len(empty), empty.schema.names) == (0, baseline.schema.names)
