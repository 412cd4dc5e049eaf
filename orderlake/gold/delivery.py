"""Logistics marts: delivery performance and freight cost by distance."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    avg,
    coalesce,
    col,
    cos,
    count,
    count_if,
    expr,
    floor,
    lit,
    radians,
    sin,
    sqrt,
    struct,
    when,
)

from orderlake.functions.dates import days_between, utc_month
from orderlake.functions.measures import sum_money, safe_divide
from orderlake.functions.text import null_to_unknown
from orderlake.operators.joins import lookup_join
from orderlake.operators.ranking import exact_medians
from orderlake.operators.rules import validate
from orderlake.silver.current import CurrentRecords
from orderlake.silver.orders import DELIVERED_AT, PURCHASED_AT, days_late, was_delivered
from orderlake.silver.places import COORDINATES, point_rules, standardize_points
from orderlake.sources.schemas import CUSTOMERS, GEOLOCATION, SELLERS
from orderlake.storage.lakehouse import GOLD, Lakehouse
from orderlake.storage.scratch import materialize

EARTH_RADIUS_KM = 6371
UNKNOWN_BAND = -1


def delivery_performance(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate days to delivery and the late delivery rate by purchase month and customer state."""
    delivered = orders.filter(was_delivered()).select(
        "customer_id",
        utc_month(PURCHASED_AT).alias("purchase_month"),
        days_between(PURCHASED_AT, DELIVERED_AT).alias("days"),
        (days_late() > 0).alias("is_late"),
    )
    # Exact percentiles use little memory here: Spark keeps one counter per distinct `days` value.
    return (
        lookup_join(
            delivered, customers.select("customer_id", "state"), ["customer_id"]
        )
        .groupBy("purchase_month", null_to_unknown("state", "UNKNOWN").alias("state"))
        .agg(
            count("*").alias("delivered_orders"),
            avg("days").alias("avg_days"),
            expr("int(percentile_disc(0.5) WITHIN GROUP (ORDER BY days))").alias(
                "median_days"
            ),
            expr("int(percentile_disc(0.9) WITHIN GROUP (ORDER BY days))").alias(
                "p90_days"
            ),
            count_if("is_late").alias("late_orders"),
            safe_divide(count_if("is_late"), count("is_late")).alias("late_share"),
        )
    )


def great_circle_km(start: Column, end: Column) -> Column:
    """Return the haversine distance between two `latitude`/`longitude` structs given in degrees."""

    def haversine(axis: str) -> Column:
        return sin(radians(end[axis] - start[axis]) / 2) ** 2

    cos_lat_product = cos(radians(start["latitude"])) * cos(radians(end["latitude"]))
    half_chord = sqrt(haversine("latitude") + cos_lat_product * haversine("longitude"))
    return 2 * EARTH_RADIUS_KM * asin(when(half_chord > 1, 1.0).otherwise(half_chord))


def freight_by_distance(
    items: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    locations: DataFrame,
    band_km: int = 250,
) -> DataFrame:
    """Aggregate items and freight by seller-to-customer distance band, geocoded by `zip_prefix`.

    Items with an unknown origin or destination are assigned to band -1.
    """
    zip_coordinates = locations.select(
        "zip_prefix", struct(*COORDINATES).alias("place")
    )

    def geocode(df: DataFrame, key: str, alias: str) -> DataFrame:
        return lookup_join(df, zip_coordinates, ["zip_prefix"]).select(
            key, col("place").alias(alias)
        )

    destinations = lookup_join(
        orders, geocode(customers, "customer_id", "destination"), ["customer_id"]
    )
    shipments = lookup_join(
        items, destinations.select("order_id", "destination"), ["order_id"]
    )
    shipments = lookup_join(
        shipments, geocode(sellers, "seller_id", "origin"), ["seller_id"]
    )
    band = coalesce(floor(col("km") / band_km) * band_km, lit(UNKNOWN_BAND))
    return (
        shipments.withColumn("km", great_circle_km(col("origin"), col("destination")))
        .groupBy(band.cast("int").alias("band_km"))
        .agg(
            count("*").alias("item_count"),
            avg("km").alias("avg_km"),
            sum_money("freight_value").alias("freight_total"),
            safe_divide(F.sum("freight_value"), count("freight_value")).alias(
                "avg_freight"
            ),
        )
    )


def gold_delivery_performance(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Write delivery time and late delivery metrics by month and state."""
    current = CurrentRecords(spark, data_dir)
    performance = delivery_performance(current.orders, current.customers)
    return (lake or Lakehouse.scratch(spark)).write(
        GOLD, "delivery_performance", performance
    )


def gold_freight_by_distance(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Write freight charges by 250 km band of seller-to-customer distance.

    Joins use raw zip prefixes, and geolocation points are not deduplicated before taking medians.
    """
    current = CurrentRecords(spark, data_dir)
    points = standardize_points(current.raw(GEOLOCATION)).withColumn(
        "zip_prefix", col("geolocation_zip_code_prefix")
    )
    locations = exact_medians(
        validate(points, point_rules()).valid, ["zip_prefix"], COORDINATES
    )
    freight = freight_by_distance(
        current.items,
        current.orders,
        current.latest(CUSTOMERS).withColumnRenamed(
            "customer_zip_code_prefix", "zip_prefix"
        ),
        current.raw(SELLERS).withColumnRenamed("seller_zip_code_prefix", "zip_prefix"),
        materialize(locations, "locations"),
    )
    return (lake or Lakehouse.scratch(spark)).write(
        GOLD, "freight_by_distance", freight
    )
