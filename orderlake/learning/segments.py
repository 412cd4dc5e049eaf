"""Customer segmentation using k-means on recency, frequency and spend (RFM).

The model is fitted to the exact distinct feature vectors, weighted by customer count. Multiple
initializations run together and share one aggregation per iteration. MLlib's k-means is unsuitable
because its initialization ignores the weights and depends on the partitioning.
"""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    from_json,
    inline,
    lit,
    log,
    log1p,
    pmod,
    stddev_pop,
    struct,
    unix_date,
    xxhash64,
)

from orderlake.functions.conditions import all_not_null
from orderlake.functions.dates import utc_date
from orderlake.functions.measures import sum_money
from orderlake.silver.current import CurrentRecords
from orderlake.silver.orders import PURCHASED_AT
from orderlake.storage.scratch import materialize

FEATURES = ("recency_days", "order_count", "spend")
NUM_INITS = 12
MAX_ITERATIONS = 100

# A run has converged once an iteration lowers its cost by less than this fraction.
TOLERANCE = 1e-3

# Centroids keyed by run index, with one run per initialization.
Centroids = dict[int, list[list[float]]]


def recency_frequency_spend(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute each customer's recency, order count and total spend.

    Recency is the number of days from their last purchase to the latest purchase by any customer.
    """
    spend = (
        items.filter("price > 0").groupBy("order_id").agg(F.sum("price").alias("spend"))
    )
    per_customer = materialize(
        orders.filter(all_not_null(["customer_id", PURCHASED_AT]))
        .join(spend, "order_id", "left")
        .groupBy("customer_id")
        .agg(
            utc_date(F.max(PURCHASED_AT)).alias("last_purchase"),
            count("*").alias("order_count"),
            sum_money("spend").alias("spend"),
        ),
        "customer-totals",
    )
    (latest_purchase,) = per_customer.agg(F.max(unix_date("last_purchase"))).first()
    recency = lit(latest_purchase).cast("int") - unix_date("last_purchase")
    return per_customer.withColumn("recency_days", recency).select(
        "customer_id", *FEATURES
    )


def assign_segments(customers: DataFrame, segments: int = 5) -> DataFrame:
    """Add a `segment` to the output of `recency_frequency_spend`, numbered by increasing spend."""
    scaled = customers.withColumn("_point", _scale_features(customers))
    points = materialize(
        scaled.groupBy("_point").agg(count("*").alias("weight")), "points"
    )
    centroids = sorted(
        _fit_kmeans(points, _init_centroids(points, segments)),
        key=lambda centroid: centroid[::-1],
    )
    return _assign_nearest_centroid(scaled, {0: centroids}).select(
        *customers.columns, "segment"
    )


def customer_segments(
    spark: SparkSession, data_dir: str, segments: int = 5
) -> DataFrame:
    """Cluster customers into segments by recency, frequency and spend."""
    current = CurrentRecords(spark, data_dir)
    return assign_segments(
        recency_frequency_spend(current.orders, current.items), segments
    )


def _scale_features(customers: DataFrame) -> Column:
    """Return an array column of the log-transformed, standardized features."""
    log_cols = [log1p(name) for name in FEATURES]
    stats = customers.agg(
        *[
            array(
                _round_for_determinism(avg(col)),
                _round_for_determinism(stddev_pop(col)),
            )
            for col in log_cols
        ]
    ).first()
    scaled_cols = [
        (col - mean) / stddev if stddev else lit(0.0)
        for col, (mean, stddev) in zip(log_cols, stats, strict=True)
    ]
    return array(*scaled_cols)


def _round_for_determinism(value: Column) -> Column:
    """Round an aggregate to remove floating-point noise that depends on task completion order."""
    return F.round(value, 8)


def _assign_nearest_centroid(points: DataFrame, centroids: Centroids) -> DataFrame:
    """Return one row per point and run (`start`), with nearest `segment` and squared `distance`."""
    # Pass the centroids as a single literal so that Spark reuses generated code when they change.
    centroids_json = json.dumps(
        [{"start": run, "_centres": vectors} for run, vectors in centroids.items()]
    )
    runs = from_json(
        lit(centroids_json), "array<struct<start: int, _centres: array<array<double>>>>"
    )
    distances = ", ".join(
        " + ".join(
            f"pow(_point[{axis}] - _centres[{segment}][{axis}], 2)"
            for axis in range(len(FEATURES))
        )
        for segment in range(max(map(len, centroids.values())))
    )
    with_distances = points.select("*", inline(runs)).selectExpr(
        "*", f"array({distances}) AS _all"
    )
    return with_distances.selectExpr(
        "*",
        "array_min(_all) AS distance",
        "int(array_position(_all, array_min(_all)) - 1) AS segment",
    )


def _init_centroids(points: DataFrame, segments: int) -> Centroids:
    """Initialize centroids with k-means++, using hash-based sampling for deterministic results."""
    origin = [0.0] * len(FEATURES)
    centroids = {run: [] for run in range(NUM_INITS)}
    for step in range(segments):
        uniform = (
            pmod(xxhash64("_point", "start", lit(step)), lit(2**52)) + 0.5
        ) / 2**52
        priority = F.col("weight") * (F.col("distance") if step else 1) / -log(uniform)
        with_distances = _assign_nearest_centroid(
            points, {run: vectors or [origin] for run, vectors in centroids.items()}
        )
        sampled_point = F.max(struct(priority, "_point"))["_point"]
        sample_by_run = dict(
            with_distances.groupBy("start").agg(sampled_point).collect()
        )
        for run, vectors in centroids.items():
            vectors.append(sample_by_run.get(run, origin))
    return centroids


def _fit_kmeans(points: DataFrame, centroids: Centroids) -> list[list[float]]:
    """Run Lloyd's algorithm from each initialization and return the lowest-cost centroids."""
    weight = F.col("weight")
    sums = [F.sum(weight * F.col("_point")[axis]) for axis in range(len(FEATURES))]
    mean = array(*[_round_for_determinism(total / F.sum(weight)) for total in sums])
    cluster_cost = F.sum(weight * F.col("distance"))
    costs, active_runs = dict.fromkeys(centroids, float("inf")), dict(centroids)
    for _ in range(MAX_ITERATIONS):
        clusters = _assign_nearest_centroid(points, active_runs).groupBy(
            "start", "segment"
        )
        new_costs = dict.fromkeys(active_runs, 0.0)
        for run, segment, centroid, cost in clusters.agg(mean, cluster_cost).collect():
            centroids[run][segment] = centroid
            new_costs[run] += cost
        active_runs = {
            run: centroids[run]
            for run in active_runs
            if new_costs[run] < costs[run] * (1 - TOLERANCE)
        }
        costs |= new_costs
        if not active_runs:
            break
    min_cost = min(costs.values())
    return next(
        centroids[run] for run in centroids if costs[run] <= min_cost * (1 + 1e-9)
    )
