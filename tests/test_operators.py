"""Tests for generic operators: results against brute force, and query plans under key skew."""

import itertools
import random
import statistics
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from orderlake.operators import baskets, ranking
from orderlake.operators.components import connected_components, build_star_edges
from orderlake.operators.deduplicate import deduplicate, latest, get_mode_per_group
from orderlake.operators.joins import enrich, lookup_join
from orderlake.operators.ranking import exact_medians, rank_by_amount
from orderlake.operators.rules import (
    ForeignKey,
    NotNull,
    Satisfies,
    Unique,
    summarize_rule_failures,
    validate,
)
from orderlake.operators.sequences import (
    Sequences,
    next_value,
    key_hash,
    key_total,
    min_following,
    previous,
    running_total,
)
from orderlake.operators.snapshots import diff_snapshots
from tests.support import get_final_plan, create_df, collect_sorted_rows

few_examples = hypothesis_settings(
    max_examples=10, deadline=None, derandomize=True, database=None
)


def test_deduplicate_keeps_latest_record_and_all_null_key_rows(spark):
    df = create_df(
        spark,
        "record_no long, id string, value string",
        [(1, "a", "old"), (5, "a", None), (2, "", "x"), (3, None, "y"), (4, None, "y")],
    )
    deduplicated_df = deduplicate(df, ["id"])
    assert collect_sorted_rows(deduplicated_df) == [
        (2, "", "x"),
        (3, None, "y"),
        (4, None, "y"),
        (5, "a", None),
    ]
    assert collect_sorted_rows(
        deduplicate(deduplicated_df, ["id"])
    ) == collect_sorted_rows(deduplicated_df)


def test_deduplicate_ranks_nulls_last_in_composite_ordering(spark):
    rows = [(1, "b", None), (1, "b", -5), (1, "a", 9)]
    df = create_df(spark, "id int, file string, price int", rows)
    assert collect_sorted_rows(deduplicate(df, ["id"], ["file", "price"])) == [
        (1, "b", -5)
    ]


def test_mode_ignores_nulls_and_breaks_ties_by_sort_order(spark):
    states = [(1, "B"), (1, "A"), (1, None), (1, None), (2, None)]
    df = create_df(spark, "id int, state string", states)
    assert collect_sorted_rows(get_mode_per_group(df, ["id"], "state")) == [(1, "A")]


def test_lookup_join_does_not_match_null_keys(spark):
    fact_df = create_df(spark, "id string", [("a",), ("",), (None,)])
    dimension_df = create_df(spark, "id string, value int", [("", 1), (None, 2)])
    assert collect_sorted_rows(lookup_join(fact_df, dimension_df, ["id"])) == [
        (None, None),
        ("", 1),
        ("a", None),
    ]


def test_lookup_join_uses_skew_join_with_aggregated_dimension(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        }
    )
    fact_df = spark.range(0, 30_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) key", "md5(string(id))"
    )
    dimension_df = latest(
        spark.range(30_000).selectExpr("id div 2 key", "id record_no"), ["key"]
    )
    assert "skew=true" not in get_final_plan(fact_df.join(dimension_df, "key", "left"))
    assert "skew=true" in get_final_plan(lookup_join(fact_df, dimension_df, ["key"]))


def test_enrich_raises_on_duplicate_lookup_key(spark):
    fact_df = create_df(spark, "id int", [(1,), (2,)])
    dimension_df = create_df(spark, "id int, value int", [(1, 5), (7, 6), (7, 6)])
    with pytest.raises(PySparkException, match='repeats the key {"id":7}'):
        enrich(fact_df, id=dimension_df).collect()


def test_validate_splits_valid_and_rejected_rows_and_lists_failed_rules_in_order(spark):
    rows = [(1, 1, None), (2, 9, -1), (2, None, 1), (None, 1, 1)]
    df = create_df(spark, "id int, parent int, size int", rows)
    rules = [
        NotNull("no_id", "id"),
        Unique("repeated", ["id"]),
        ForeignKey(
            "orphan",
            "parent",
            create_df(spark, "key int", [(1,), (1,), (None,)]),
            "key",
        ),
        Satisfies("negative", col("size") >= 0),
    ]
    valid_df, rejected_df = validate(df, rules)
    assert collect_sorted_rows(valid_df) == [(1, 1, None)]
    assert collect_sorted_rows(rejected_df) == [
        (None, 1, 1, ["no_id"]),
        (2, None, 1, ["repeated"]),
        (2, 9, -1, ["repeated", "orphan", "negative"]),
    ]
    assert collect_sorted_rows(summarize_rule_failures(df, rules[:2])) == [
        ("no_id", 4, 1, 0.25),
        ("repeated", 4, 2, 0.5),
    ]
    with pytest.raises(ValueError, match="no_id"):
        validate(df, [rules[0], rules[0]])


snapshots = st.dictionaries(
    st.integers(0, 5), st.tuples(*[st.sampled_from(["a", "", None])] * 2)
)


@few_examples
@given(old=snapshots, new=snapshots)
def test_applying_diff_to_old_snapshot_produces_new_snapshot(spark, old, new):
    snapshot_dfs = [
        create_df(
            spark,
            "id int, a string, b string",
            [(key, *row) for key, row in rows.items()],
        )
        for rows in (old, new)
    ]
    patched = dict(old)
    for key, op, a, b, changed_columns in collect_sorted_rows(
        diff_snapshots(*snapshot_dfs, ["id"])
    ):
        assert bool(changed_columns) == (op == "U")
        assert (key in old) == (op != "I")
        if op == "D":
            assert patched.pop(key) == (a, b)
        else:
            patched[key] = (a, b)
    assert patched == new


@pytest.mark.parametrize("rows", [[(1, "a"), (1, "a")], [(None, "a")]])
def test_diff_snapshots_raises_on_null_or_duplicate_key(spark, rows):
    snapshot_df = create_df(spark, "id int, value string", rows)
    with pytest.raises(PySparkException, match="null or repeated key"):
        diff_snapshots(snapshot_df, snapshot_df, ["id"]).collect()


keyed_values = st.tuples(st.sampled_from("abc"), st.none() | st.integers(-5, 5))


@few_examples
@given(
    entries=st.lists(keyed_values, min_size=12),
    split_points=st.sets(st.integers(-1, 15), min_size=1),
)
def test_scan_results_are_independent_of_hot_key_split_points(
    spark, entries, split_points
):
    rows = [(key, position, value) for position, (key, value) in enumerate(entries)]
    df = create_df(spark, "key string, position int, value int", rows)
    hot_key_hashes = collect_sorted_rows(
        create_df(spark, "key string", [("a",), ("b",)]).select(key_hash(["key"]))
    )
    scanned_df = Sequences(
        ["key"],
        ["position"],
        [hash_value for (hash_value,) in hot_key_hashes],
        sorted(split_points),
    ).scan(
        df,
        so_far=running_total(col("value")),
        overall=key_total(col("value")),
        before=previous(col("value")),
        after=next_value(col("position")),
        least_after=min_following(col("value")),
    )

    def compute_expected(key: str, position: int) -> tuple:
        key_rows = [
            (row_pos, value) for row_key, row_pos, value in rows if row_key == key
        ]
        non_null_rows = [
            (row_pos, value) for row_pos, value in key_rows if value is not None
        ]
        return (
            sum(value for row_pos, value in non_null_rows if row_pos <= position),
            sum(value for _, value in non_null_rows) if non_null_rows else None,
            next(
                (
                    value
                    for row_pos, value in reversed(non_null_rows)
                    if row_pos < position
                ),
                None,
            ),
            next((row_pos for row_pos, _ in key_rows if row_pos > position), None),
            min(
                (value for row_pos, value in non_null_rows if row_pos > position),
                default=None,
            ),
        )

    assert collect_sorted_rows(scanned_df) == [
        (*row, *compute_expected(*row[:2])) for row in sorted(rows)
    ]


def test_scan_distributes_hot_key_across_partitions(spark, settings):
    settings(
        {"spark.sql.shuffle.partitions": "16", "spark.sql.adaptive.enabled": "false"}
    )
    df = spark.range(20_000).selectExpr("if(id % 4 = 0, id, -1) AS key", "id")
    scanned_df = Sequences.measure(df, ["key"], "id").scan(
        df, place=running_total(lit(1))
    )
    partition_stats_df = scanned_df.groupBy(spark_partition_id()).agg(
        F.count("place"), F.max("place")
    )
    _, partition_sizes, max_row_numbers = zip(
        *collect_sorted_rows(partition_stats_df), strict=True
    )
    assert max(max_row_numbers) == 15_000
    assert max(partition_sizes) < 4_000


@pytest.mark.parametrize("values", [5, 10**6])
def test_medians_are_exact_for_hot_and_small_groups(spark, monkeypatch, values):
    monkeypatch.setattr(ranking, "SMALL_GROUP", 3)
    rng = random.Random(3)
    points = [
        (int(rng.paretovariate(0.5)) - 1, rng.randrange(values) / 4)
        for _ in range(30_000)
    ]
    groups = defaultdict(list)
    for key, value in points:
        groups[key].append(value)
    medians_df = exact_medians(
        create_df(spark, "key int, x double", [*points, (0, None)]), ["key"], ["x"]
    )
    assert dict(collect_sorted_rows(medians_df)) == {
        key: statistics.median(groups[key]) for key in groups
    }


def test_tied_amounts_have_same_rank_and_cumulative_share(spark):
    df = create_df(spark, "id int, amount int", [(1, 6), (2, 2), (3, 2), (4, 0)])
    ranked_df = rank_by_amount(df, "amount", "rank", "share")
    assert collect_sorted_rows(ranked_df) == [
        (1, 6, 1, 0.6),
        (2, 2, 2, 1.0),
        (3, 2, 2, 1.0),
        (4, 0, 4, 1.0),
    ]


def test_connected_components_handles_long_chains_cycles_and_stars(spark):
    chain = random.Random(5).sample(range(100, 200), 100)
    edges = [
        *itertools.pairwise(chain),
        (1, 2),
        (2, 3),
        (3, 1),
        (1, 3),
        (7, 7),
        (8, None),
    ]
    edges += [(60, leaf) for leaf in range(50, 60)]
    expected = {
        **dict.fromkeys(chain, 100),
        **dict.fromkeys([1, 2, 3], 1),
        **dict.fromkeys(range(50, 61), 50),
    }
    components_df = connected_components(create_df(spark, "a int, b int", edges))
    assert collect_sorted_rows(components_df) == sorted(expected.items())


def test_star_edge_count_is_linear_in_group_size(spark):
    nodes_df = spark.range(1000).withColumn("kiosk", lit("k"))
    assert build_star_edges(nodes_df, "id", "kiosk").count() == 999


@pytest.mark.parametrize("min_baskets", [1, 2, 4])
def test_frequent_pairs_match_brute_force_counts(spark, monkeypatch, min_baskets):
    monkeypatch.setattr(baskets, "ITEMS_PER_TILE", 4)
    rng = random.Random(min_baskets)
    basket_items = [
        sorted(rng.sample(range(25), rng.choice([1, 2, 3, 5, 20]))) for _ in range(25)
    ]
    rows = [
        (basket, item) for basket, items in enumerate(basket_items) for item in items
    ]
    with_duplicates_df = create_df(spark, "b int, i int", [*rows, *rows[:9], (0, None)])
    entries_df = baskets.materialize_basket_entries(with_duplicates_df, "b", "i")
    counts = Counter(
        pair for items in basket_items for pair in itertools.combinations(items, 2)
    )
    expected = sorted(
        (*pair, count) for pair, count in counts.items() if count >= min_baskets
    )
    assert (
        collect_sorted_rows(baskets.find_frequent_pairs(entries_df, min_baskets))
        == expected
    )


def test_frequent_pairs_count_large_basket_without_pair_explosion(spark):
    large_basket_df = spark.range(100_000).selectExpr("0 AS basket", "id AS item")
    entries_df = large_basket_df.union(
        create_df(spark, "basket int, item long", [(1, 5), (1, 6), (1, -1)])
    )
    assert collect_sorted_rows(baskets.find_frequent_pairs(entries_df, 2)) == [
        (5, 6, 2)
    ]
