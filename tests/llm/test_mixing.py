"""Test token budgets against hand-computed values and sampling against a sequential epoch scan."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, explode, lit, xxhash64

from orderlake.llm.mixing import MixConfig, compute_leaf_budgets, mix_sources
from tests.support import create_df, collect_sorted_rows

AVAILABLE_TOKENS = {"a/en/1": 50, "a/en/2": 500, "a/de/3": 100, "b/en/4": 10_000}


@pytest.mark.parametrize(
    ("weights", "budget", "expected"),
    [
        ({}, 200, [25, 25, 50, 100]),
        ({"lang": {"en": 3}}, 800, [50, 250, 100, 400]),
        ({}, 1000, [50, 350, 100, 500]),
        ({}, 2000, [50, 500, 100, 1350]),
        ({}, 99_999, [50, 500, 100, 10_000]),
        ({"domain": {"a": 4}, "lang": {"a/en": 0}}, 200, [100, 100]),
    ],
    ids=[
        "no shortage",
        "to a sibling",
        "to an uncle",
        "to another domain",
        "too little",
        "excluded",
    ],
)
def test_shortfall_is_reallocated_to_nearest_leaves_with_capacity(
    spark, weights, budget, expected
):
    rows = [(leaf.split("/"), n_tokens) for leaf, n_tokens in AVAILABLE_TOKENS.items()]
    leaves_df = create_df(spark, "leaf array<string>, supply long", rows)
    budgets = compute_leaf_budgets(
        leaves_df, MixConfig(weights, budget=budget, max_epochs=1)
    ).collect()
    assert [
        row.budget for row in sorted(budgets, key=lambda row: row.leaf[2])
    ] == expected


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    sources = ["hot"] * 500 + ["small"] * 40 + [None] * 90
    rows = [
        (doc_id, source, rng.randrange(30)) for doc_id, source in enumerate(sources)
    ]
    return create_df(
        spark, "doc_id long, source string, length long", [*rows, (999, "hot", None)]
    )


def test_each_leaf_fills_budget_in_seeded_epoch_order(spark, docs):
    config = MixConfig(levels=["source"], budget=4200, max_epochs=3, seed=5)
    epochs_df = docs.filter("length > 0").withColumn(
        "epoch", explode(lit([0, 1, 2]).cast("array<long>"))
    )
    expected, tokens_by_source = [], Counter()
    for row in epochs_df.orderBy(
        "epoch", xxhash64(lit(5), "epoch", "doc_id")
    ).collect():
        if tokens_by_source[row.source] < 1400:
            tokens_by_source[row.source] += row.length
            expected.append((row.doc_id, row.epoch))
    mixed_df = mix_sources(docs, config, tokens=col("length"))
    assert collect_sorted_rows(mixed_df.select("doc_id", "epoch")) == sorted(expected)
    assert max(epoch for _, epoch in expected) == 2


def test_larger_budget_selects_superset_and_seed_changes_sample(docs):
    small_sample, large_sample, reseeded_sample = (
        set(
            mix_sources(
                docs, MixConfig(levels=["source"], **overrides), col("length")
            ).toArrow()["doc_id"]
        )
        for overrides in ({"budget": 600}, {"budget": 900}, {"budget": 600, "seed": 1})
    )
    assert small_sample < large_sample and small_sample != reseeded_sample
