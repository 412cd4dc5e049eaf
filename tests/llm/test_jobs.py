"""Test jobs against their reference SQL, the pipeline on synthetic cases, and workspace cleanup."""

import random
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit

import corpus_pipeline
from orderlake.jobs import expected_sql
from orderlake.llm import jobs
from orderlake.llm.workspace import STEP_SETTINGS, Workspace
from tests.llm.texts import replace_random_words, generate_words
from tests.support import (
    assert_same_rows,
    get_final_plan,
    create_df,
    collect_sorted_rows,
)

JOBS_WITH_SQL = [
    jobs.near_duplicate_links,
    jobs.substring_dedup,
    jobs.line_dedup,
    jobs.exact_dedup,
]


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, samples, job):
    data_dir = samples / "sf0.01"
    with duckdb.connect() as connection:
        connection.read_parquet(str(data_dir / "documents.parquet")).create_view(
            "documents"
        )
        expected = connection.sql(expected_sql(job)).to_arrow_table()
    assert_same_rows(job(spark, str(data_dir)), expected)


@pytest.mark.parametrize("job", [jobs.source_mix, jobs.chat_windows, jobs.exact_dedup])
def test_job_runs_no_python_on_executors(spark, samples, job, monkeypatch):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(
        writer: DataFrameWriter, *args: object, **kwargs: object
    ) -> None:
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    plans.append(get_final_plan(job(spark, str(samples / "sf0.001"))))
    for operator in (
        "Python",
        "Arrow",
        "Pandas",
        "ExistingRDD",
        "Cartesian",
        "NestedLoop",
    ):
        assert operator not in "".join(plans)


def test_workspace_deletes_only_temporary_tables_and_restores_settings(spark):
    with Workspace("test") as workspace:
        tables = [workspace.store(spark.range(3)), workspace.keep(spark.range(3))]
        files = [
            Path(table.inputFiles()[0].removeprefix("file://")) for table in tables
        ]
    assert [file.exists() for file in files] == [False, True]
    assert all(spark.conf.get(key) != value for key, value in STEP_SETTINGS.items())


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    """Write a corpus of 60 clean documents, 20 with a made-up toxic word, and special cases."""
    rng = random.Random(1)
    data_dir = tmp_path_factory.mktemp("corpus")
    benchmark_text, texts = " ".join(generate_words(rng, 30)), [
        generate_words(rng, 200) for _ in range(84)
    ]
    for words in texts[60:80]:
        words[::40] = ["zorgleb"] * 5
    texts = [
        " ".join(words)
        for words in [*texts, texts[0], replace_random_words(rng, texts[1], 2)]
    ]
    texts[80:83] = [f"{text}\nSubscribe to our newsletter" for text in texts[80:83]]
    texts[83] += f" {benchmark_text}"
    rows = [
        (
            doc_id,
            text,
            rng.choice(["en", "de", None]),
            rng.choice(["src0", "src15"]),
            len(text or ""),
        )
        for doc_id, text in enumerate([*texts, None, ""])
    ]
    tables = {
        "documents": (
            "doc_id long, text string, lang string, source string, n_chars long",
            rows,
        ),
        "labels": (
            "doc_id long, toxic int",
            [(doc_id, int(doc_id >= 60)) for doc_id in range(75)],
        ),
        "benchmark": ("item_id long, text string", [(1, benchmark_text)]),
    }
    for name, (schema, rows) in tables.items():
        create_df(spark, schema, rows).write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    docs = docs.union(docs.where("doc_id = 5")).union(
        docs.limit(1).withColumn("doc_id", lit(None))
    )
    docs = docs.withColumns(
        dict.fromkeys(["score", "row", "keep_runs", "epoch"], lit("theirs"))
    )
    input_dtypes = docs.dtypes
    remaining_ids = set(range(88))
    removed_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = Workspace("test").keep(stage(spark, docs, corpus))
        ids = [doc_id for (doc_id,) in collect_sorted_rows(docs.select("doc_id"))]
        assert docs.dtypes == input_dtypes and len(ids) == len(remaining_ids & set(ids))
        removed_by_stage.append(sorted(remaining_ids - set(ids)))
        remaining_ids = set(ids)
    assert removed_by_stage == [list(range(60, 80)), [], [84, 85], [83]]
    assert collect_sorted_rows(
        docs.where("text LIKE '%Subscribe%'").select("doc_id")
    ) == [(82,)]
    assert docs.where("n_chars != length(text)").isEmpty()
    mixed_df = corpus_pipeline.STAGES[-1][1](spark, docs, corpus)
    tokens_by_domain = dict(
        collect_sorted_rows(mixed_df.groupBy("domain").sum("n_tokens"))
    )
    assert 2.5 < tokens_by_domain["web"] / tokens_by_domain["books"] < 4


def test_pipeline_handles_empty_corpus(spark, corpus, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        df = spark.read.parquet(f"{corpus}/{name}.parquet")
        df.limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
