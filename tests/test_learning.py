"""Tests for model accuracy on held-out data and the absence of data leakage."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from orderlake.learning.delivery_risk import predict_delivery_risk, late_delivery_risk
from orderlake.learning.forecast import sales_forecast
from orderlake.learning.recommendations import product_recommendations, recommend
from orderlake.learning.segments import FEATURES, assign_segments, customer_segments
from orderlake.silver.current import CurrentRecords
from orderlake.silver.orders import (
    APPROVED_AT,
    DELIVERED_AT,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
    SHIPPED_AT,
)
from tests.support import (
    assert_same_rows,
    at,
    query_expected_result,
    create_df,
    collect_sorted_rows,
)


def compute_squared_centroid_distances(
    points: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def compute_min_kmeans_cost(points: np.ndarray, n_init: int) -> float:
    rng, costs = np.random.default_rng(0), []
    for _ in range(n_init):
        distances = ((points[:, None] - rng.choice(points, 5)) ** 2).sum(axis=2)
        for _ in range(40):
            distances = compute_squared_centroid_distances(
                points, distances.argmin(axis=1)
            )
        costs.append(distances.min(axis=1).sum())
    return min(costs)


def assert_near_optimal_clustering(segments_df: DataFrame) -> None:
    customers = segments_df.toArrow().to_pandas()
    log_features = np.log1p(customers[list(FEATURES)].to_numpy(float))
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    segments = customers.segment.to_numpy()
    distances = compute_squared_centroid_distances(points, segments)
    assert set(segments) == set(range(5))
    assert distances[
        np.arange(len(points)), segments
    ].sum() <= 1.05 * compute_min_kmeans_cost(points, 30)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.97


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segmentation_is_near_optimal(spark, samples, scale):
    segments_df = customer_segments(spark, str(samples / scale))
    assert_near_optimal_clustering(segments_df)


def test_segmentation_is_near_optimal_with_dense_clusters_and_outliers(spark):
    rng = random.Random(6)
    clustered_rows = [
        (days, 1, spend) for days in (60, 300) for spend in (20, 90)
    ] * 2500
    outlier_rows = [
        (rng.randrange(500), rng.randint(1, 3), rng.randrange(900)) for _ in range(300)
    ]
    customers_df = create_df(
        spark,
        "recency_days int, order_count long, spend int",
        clustered_rows + outlier_rows,
    )
    assert_near_optimal_clustering(assign_segments(customers_df))


def test_closely_spaced_points_populate_all_segments(spark):
    rows = [(0, 1, 0.0)] * 300 + [(0, 1, 100 + cents / 100) for cents in range(600)]
    customers_df = create_df(
        spark, "recency_days int, order_count long, spend double", rows
    )
    sizes = [
        size
        for _, size in collect_sorted_rows(
            assign_segments(customers_df).groupBy("segment").count()
        )
    ]
    assert sizes == pytest.approx([300, 150, 150, 150, 150], abs=10)


def test_segmentation_uses_exact_rfm_features_and_is_deterministic(
    spark, messy_dir, settings
):
    first_run = customer_segments(spark, messy_dir).toArrow()
    expected_features = query_expected_result(
        customer_segments, messy_dir, "recency_frequency_spend"
    )
    assert_same_rows(first_run.drop_columns("segment"), expected_features)
    settings({"spark.sql.shuffle.partitions": "7"})
    assert_same_rows(customer_segments(spark, messy_dir), first_run)


def test_identical_customers_share_a_segment(spark, shop):
    orders = [
        {"order_id": name, "customer_id": name, PURCHASED_AT: "2024-01-01"}
        for name in "abc"
    ]
    assert (
        collect_sorted_rows(
            customer_segments(spark, shop(orders=orders)).select("segment")
        )
        == [(0,)] * 3
    )


def test_late_orders_get_higher_risk_scores(spark, samples):
    predictions = late_delivery_risk(spark, str(samples / "sf0.1")).collect()
    late_risks, on_time_risks = (
        np.array([order.risk for order in predictions if order.is_late is label])
        for label in (True, False)
    )
    assert all(0 <= order.risk <= 1 for order in predictions)
    assert min(len(late_risks), len(on_time_risks)) >= 200
    assert (late_risks[:, None] > on_time_risks).mean() >= 0.78


def test_delivery_risk_does_not_leak_outcomes_of_scored_orders(spark, messy_dir):
    records = CurrentRecords(spark, messy_dir)
    cutoff = at("2023-02-01")
    is_scored = col(PURCHASED_AT) >= lit(cutoff)
    backdated_columns = {
        name: when(is_scored, lit(at("2020-01-01"))).otherwise(col(name))
        for name in (APPROVED_AT, SHIPPED_AT, DELIVERED_AT)
    }
    original_df, backdated_df = (
        predict_delivery_risk(
            orders_df, records.items, records.customers, records.sellers, cutoff
        ).drop("is_late")
        for orders_df in (records.orders, records.orders.withColumns(backdated_columns))
    )
    risks = collect_sorted_rows(original_df)
    assert [row[:1] for row in risks] == collect_sorted_rows(
        records.orders.where(is_scored).select("order_id")
    )
    assert len({risk for _, risk in risks}) > 1
    assert dict(collect_sorted_rows(backdated_df)) == pytest.approx(
        dict(risks), abs=1e-6
    )


def test_distant_delivery_estimate_lowers_risk_and_placeholder_is_treated_as_null(
    spark, shop
):
    def make_order(
        order_id: str,
        purchase_date: date,
        estimated_date: date | None,
        **extra_fields: str,
    ) -> dict:
        return {
            "order_id": order_id,
            PURCHASED_AT: str(purchase_date),
            ESTIMATED_DELIVERY_AT: estimated_date and str(estimated_date),
            **extra_fields,
        }

    training_date = date(2024, 1, 1)
    scoring_date = date(2024, 4, 1)
    estimates = {
        "far": scoring_date + timedelta(400),
        "placeholder": date(9999, 1, 1),
        "none": None,
    }
    orders = [
        make_order(order_id, scoring_date, estimated_date)
        for order_id, estimated_date in estimates.items()
    ] + [
        make_order(
            str(days),
            training_date,
            training_date + timedelta(days),
            **{DELIVERED_AT: "2024-01-15"},
        )
        for days in range(1, 30)
    ]
    risks = dict(
        collect_sorted_rows(
            late_delivery_risk(spark, shop(orders=orders)).drop("is_late")
        )
    )
    assert risks["far"] < 0.01 < risks["none"] == risks["placeholder"]


def test_forecast_trains_on_full_history(spark, shop):
    cutoff = date(2024, 6, 3)

    def forecast_monday_orders(prior_year_count: int) -> float:
        counts = dict.fromkeys(range(1, 60), 2) | {52: prior_year_count}
        orders = [
            {
                "order_id": f"{weeks_ago}/{i}",
                PURCHASED_AT: str(cutoff - timedelta(weeks=weeks_ago)),
            }
            for weeks_ago, count in counts.items()
            for i in range(count)
        ]
        placeholder = {"order_id": "undated", PURCHASED_AT: "1970-01-01"}
        return collect_sorted_rows(
            sales_forecast(spark, shop(orders=[*orders, placeholder]))
        )[0][3]

    assert (
        forecast_monday_orders(3)
        < forecast_monday_orders(2)
        == pytest.approx(2, abs=0.001)
    )


def test_forecast_outperforms_flat_baseline(spark, samples):
    forecast = sales_forecast(spark, str(samples / "sf0.1")).toArrow().to_pandas()
    assert sorted(forecast.forecast_date) == [
        date(2024, 6, 3) + timedelta(n) for n in range(28)
    ]
    forecast_error = (forecast.forecast_orders - forecast.actual_orders).abs().sum()
    assert (
        forecast_error
        <= 0.6 * (forecast.baseline_orders - forecast.actual_orders).abs().sum()
    )


def test_forecast_captures_weekly_seasonality_and_ignores_outliers_and_future_data(
    spark, shop
):
    cutoff = date(2024, 6, 3)
    counts = {day: (4, 2, 2, 2, 1, 0, 0)[day % 7] for day in range(-70, 0)} | {
        -33: 90,
        1: 500,
    }
    orders = [
        {"order_id": f"{day}/{i}", PURCHASED_AT: str(cutoff + timedelta(day))}
        for day, count in counts.items()
        for i in range(count)
    ]
    _, actual, baseline, forecast = zip(
        *collect_sorted_rows(sales_forecast(spark, shop(orders=orders)))
    )
    assert actual == (0, 500, *[0] * 26)
    assert baseline == pytest.approx([11 / 7] * 28)
    assert forecast == pytest.approx([4, 2, 2, 2, 1, 0, 0] * 4)


def test_recommendation_hit_rate_is_at_least_twice_best_seller_baseline(spark, samples):
    train_purchases = defaultdict(set)
    holdout_purchases = defaultdict(set)
    recommendations = defaultdict(list)
    purchases = query_expected_result(
        product_recommendations, samples / "sf0.1", "purchases_by_period"
    )
    for customer, product, is_train in collect_sorted_rows(purchases):
        (train_purchases if is_train else holdout_purchases)[customer].add(product)
    for customer, rank, product in collect_sorted_rows(
        product_recommendations(spark, str(samples / "sf0.1"))
    ):
        recommendations[customer].append(product)
        assert rank == len(recommendations[customer])
    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    assert recommendations.keys() == train_purchases.keys()
    hits = baseline_hits = 0
    for customer, purchased in train_purchases.items():
        assert (
            len(
                {
                    product
                    for product in recommendations[customer]
                    if product in buyer_counts
                }
                - purchased
            )
            == 10
        )
        baseline = [
            product
            for product in best_sellers[: 10 + len(purchased)]
            if product not in purchased
        ]
        hits += not holdout_purchases[customer].isdisjoint(recommendations[customer])
        baseline_hits += not holdout_purchases[customer].isdisjoint(baseline[:10])
    assert hits >= 2 * baseline_hits >= 200


def test_recommendations_match_brute_force_scoring(spark):
    rng = random.Random(4)
    purchased = {
        f"c{i}": set(rng.sample(range(30), rng.choice([1, 2, 6, 28])))
        for i in range(25)
    }
    rows = [
        (customer_id, product, f"k{product % 4}")
        for customer_id in purchased
        for product in purchased[customer_id]
    ]
    buyer_counts = Counter(row[1] for row in rows)
    category_counts = Counter(row[1] % 4 for row in rows)

    def compute_score(customer: str, product: int) -> float:
        category_affinity = np.mean(
            [other % 4 == product % 4 for other in purchased[customer]]
        )
        return buyer_counts[product] * (
            category_affinity / category_counts[product % 4] + 1 / len(rows)
        )

    purchases_df = create_df(
        spark, "customer_id string, product_id int, category string", rows
    )
    recommendations = collect_sorted_rows(recommend(purchases_df, count=4))
    for customer_id in purchased:
        candidate_scores = [
            compute_score(customer_id, product)
            for product in buyer_counts.keys() - purchased[customer_id]
        ]
        actual_scores = [
            compute_score(customer_id, product)
            for customer, _, product in recommendations
            if customer == customer_id
        ]
        assert actual_scores == pytest.approx(
            sorted(candidate_scores, reverse=True)[:4]
        )
