"""Tests comparing sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from orderlake.analytics.estimates import (
    approx_active_visitors,
    approx_delivery_percentiles,
    approx_distinct_keys,
)
from orderlake.quality.keys import SKEW_PRONE_COLUMNS, approx_hot_keys
from tests.support import query_expected_result, query_duckdb, collect_sorted_rows


@pytest.fixture(params=["sample", "messy"])
def data_dir(request, samples, messy_dir) -> str:
    return messy_dir if request.param == "messy" else str(samples / "sf0.1")


@pytest.mark.parametrize(
    ("job", "exact_sql", "exact_columns", "tolerance"),
    [
        (approx_distinct_keys, "exact_distinct_keys", 2, 0.03),
        (approx_active_visitors, "exact_active_visitors", 1, 0.05),
    ],
)
def test_distinct_counts_are_within_tolerance(
    spark, data_dir, job, exact_sql, exact_columns, tolerance
):
    exact_rows = collect_sorted_rows(query_expected_result(job, data_dir, exact_sql))
    for estimated, exact in zip(
        collect_sorted_rows(job(spark, data_dir)), exact_rows, strict=True
    ):
        assert estimated[:exact_columns] == exact[:exact_columns]
        assert estimated[exact_columns:] == pytest.approx(
            exact[exact_columns:], rel=tolerance
        )


def test_distinct_counts_update_without_rereading_earlier_batches(spark, shop, lake):
    approx_distinct_keys(
        spark, shop(orders=[{"order_id": ""}, {"order_id": None}]), lake
    )
    new_batch_dir = shop(
        orders=[{"order_id": order_id, "batch_no": 1} for order_id in ("", "a")]
    )
    estimates = approx_distinct_keys(spark, new_batch_dir, lake)
    assert collect_sorted_rows(
        estimates.select("orders_in_batch", "orders_to_date")
    ) == [(2, 2), (2, 3)]


def test_delivery_percentiles_are_observed_values_within_rank_tolerance(
    spark, data_dir
):
    deliveries = query_expected_result(
        approx_delivery_percentiles, data_dir, "delivery_durations"
    )
    durations = defaultdict(list)
    for month, seconds in collect_sorted_rows(deliveries):
        durations[month].append(seconds)
        durations["all"].append(seconds)
    estimates = collect_sorted_rows(approx_delivery_percentiles(spark, data_dir))
    assert [row[:2] for row in estimates] == sorted(
        (key, len(durations[key])) for key in durations
    )
    for month, count, *percentiles in estimates:
        sorted_durations = sorted(durations[month])
        rank_tolerance = 0.002 * count + 1
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            min_rank = bisect_left(sorted_durations, estimate) + 1
            max_rank = bisect_right(sorted_durations, estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= quantile * count
                <= max_rank + rank_tolerance
            )


def test_hot_keys_include_all_frequent_values_and_no_rare_values(spark, data_dir):
    report_rows = collect_sorted_rows(approx_hot_keys(spark, data_dir))
    for source, column in SKEW_PRONE_COLUMNS:
        sql = f"SELECT {column}, count({column}) FROM {source.raw_table} GROUP BY 1"
        exact_counts = dict(collect_sorted_rows(query_duckdb(data_dir, sql)))
        total = sum(exact_counts.values())
        hot_keys = {
            row[2]: row[3:]
            for row in report_rows
            if row[:2] == (source.raw_table, column)
        }
        assert {
            value for value in exact_counts if exact_counts[value] >= 0.01 * total
        } <= hot_keys.keys()
        for value, (estimate, reported_total) in hot_keys.items():
            assert exact_counts[value] >= 0.005 * total
            assert abs(estimate - exact_counts[value]) <= 0.005 * total
            assert reported_total == total
