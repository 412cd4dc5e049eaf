"""Predict the probability of late delivery from features known at purchase time.

The model is a logistic regression on the promised lead time, the historical delivery times of the
order's destination, route and sellers, and its freight cost as a proxy for distance.
"""

from datetime import UTC, datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    log1p,
    when,
    year,
)

from orderlake.functions.dates import days_between, utc_date
from orderlake.functions.measures import null_to_zero
from orderlake.operators.joins import lookup_join
from orderlake.silver.current import CurrentRecords
from orderlake.silver.orders import (
    DELIVERED_AT,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
    days_late,
)
from orderlake.storage.scratch import materialize

DEFAULT_CUTOFF = datetime(2024, 3, 1, tzinfo=UTC)

# Each feature is a target encoding: the mean historical delivery time grouped by these columns.
SLOWNESS_FEATURES = {
    "destination_slowness": ["destination"],
    "route_slowness": ["origin", "destination"],
    "seller_slowness": ["seller_id"],
}
FEATURES = ("promised", "freight", *SLOWNESS_FEATURES)

# Smoothing pseudo-count, in orders, that shrinks each group's mean toward the global mean.
PRIOR_ORDERS = 5

# Source systems use sentinel dates outside this range, such as 1970 or 9999, for unknown times.
VALID_YEAR_RANGE = (1971, 2098)


def predict_delivery_risk(
    orders: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    cut: datetime,
) -> DataFrame:
    """Train on orders delivered before `cut` and score orders placed at or after it."""
    shipments = materialize(
        _build_shipments(orders, items, customers, sellers, cut), "shipments"
    )
    train_means = (
        shipments.filter("is_example")
        .agg(
            *[
                null_to_zero(avg(name)).alias(name)
                for name in ("took", "promised", "freight")
            ],
            avg(col("is_late").cast("int")).alias("late_share"),
        )
        .first()
    )
    imputed = [
        coalesce(avg(name), lit(train_means.asDict().get(name))) for name in FEATURES
    ]
    features = materialize(
        _add_slowness_features(shipments, train_means.took)
        .groupBy("order_id", "is_late", "is_example")
        .agg(array(*imputed).alias("values")),
        "order-features",
    ).withColumn("features", array_to_vector(col("values")))

    scoring_df = features.filter("NOT is_example")
    if train_means.late_share in (None, 0, 1):
        return scoring_df.select(
            "order_id", "is_late", lit(train_means.late_share or 0.0).alias("risk")
        )
    train_df = features.filter("is_example").withColumn(
        "label", col("is_late").cast("double")
    )
    model = LogisticRegression(regParam=1e-3, tol=1e-5).fit(train_df)
    risk = vector_to_array(col("probability"))[1]
    return model.transform(scoring_df).select(
        "order_id", "is_late", F.round(risk, 6).alias("risk")
    )


def late_delivery_risk(
    spark: SparkSession, data_dir: str, cut: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the probability of late delivery for each order placed at or after `cut`.

    The actual outcome is included where known, for model evaluation.
    """
    current = CurrentRecords(spark, data_dir)
    return predict_delivery_risk(
        current.orders, current.items, current.customers, current.sellers, cut
    )


def _build_shipments(
    orders: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    cut: datetime,
) -> DataFrame:
    """Build one row per order and seller. Only training rows have `took`, the log delivery time."""
    is_scoring = col(PURCHASED_AT) >= lit(cut)
    is_training = (
        ~is_scoring & (col(DELIVERED_AT) < lit(cut)) & isnotnull(ESTIMATED_DELIVERY_AT)
    )
    eligible_orders = orders.filter(is_scoring | is_training).select(
        "order_id",
        "customer_id",
        (days_late() > 0).alias("is_late"),
        is_training.alias("is_example"),
        _log_days(PURCHASED_AT, ESTIMATED_DELIVERY_AT).alias("promised"),
        when(is_training, _log_days(PURCHASED_AT, DELIVERED_AT)).alias("took"),
    )
    freight = avg(when(col("freight_value") > 0, log1p("freight_value")))
    shipment_freight = items.groupBy("order_id", "seller_id").agg(
        freight.alias("freight")
    )
    destinations = customers.select("customer_id", col("state").alias("destination"))
    origins = sellers.select("seller_id", col("state").alias("origin"))
    shipments = eligible_orders.join(shipment_freight, "order_id", "left")
    return lookup_join(
        lookup_join(shipments, destinations, ["customer_id"]), origins, ["seller_id"]
    )


def _log_days(start: str, end: str) -> Column:
    """Return log1p of the uncapped duration in days, or null if negative or on a sentinel date."""
    days = days_between(start, end)
    start_valid, end_valid = (
        year(utc_date(name)).between(*VALID_YEAR_RANGE) for name in (start, end)
    )
    return when(start_valid & end_valid & (days >= 0), log1p(days))


def _add_slowness_features(shipments: DataFrame, global_mean: float) -> DataFrame:
    """Add each group's smoothed mean log delivery time, relative to `global_mean`.

    Training rows use leave-one-out encoding to prevent target leakage.
    """
    residual = col("took") - global_mean
    other_count = null_to_zero("examples") - (
        isnotnull("examples") & residual.isNotNull()
    ).cast("int")
    slowness = null_to_zero(col("excess") - null_to_zero(residual)) / (
        other_count + PRIOR_ORDERS
    )
    encoded = shipments
    for feature, keys in SLOWNESS_FEATURES.items():
        group_stats = shipments.groupBy(*keys).agg(
            F.sum(residual).alias("excess"), count(residual).alias("examples")
        )
        encoded = lookup_join(encoded, group_stats, keys).withColumn(feature, slowness)
        encoded = encoded.drop("excess", "examples")
    return encoded
