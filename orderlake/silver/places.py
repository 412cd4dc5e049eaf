"""Coordinates, state and city for each zip prefix, derived from noisy geolocation data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, levenshtein, when

from orderlake.functions.text import city_name, normalize_code, zip_prefix
from orderlake.operators.deduplicate import get_mode_per_group
from orderlake.operators.joins import lookup_join
from orderlake.operators.keys import count_rows_per_key
from orderlake.operators.ranking import exact_medians
from orderlake.operators.rules import NotNull, Rule, Satisfies, validate
from orderlake.sources.raw import read_raw
from orderlake.sources.schemas import GEOLOCATION
from orderlake.storage.lakehouse import SILVER, Lakehouse, quarantine_name
from orderlake.storage.scratch import materialize

COORDINATES = ("latitude", "longitude")


def standardize_points(geolocation: DataFrame) -> DataFrame:
    """Add standardized `zip_prefix` and `state` columns, and rename the coordinate columns."""
    return geolocation.withColumns(
        {
            "zip_prefix": zip_prefix("geolocation_zip_code_prefix"),
            "state": normalize_code("geolocation_state"),
        }
    ).withColumnsRenamed(
        {"geolocation_lat": "latitude", "geolocation_lng": "longitude"}
    )


def point_rules() -> list[Rule]:
    """Return rules requiring a zip prefix and in-range coordinates, not the (0, 0) placeholder."""
    latitude, longitude = map(col, COORDINATES)
    return [
        NotNull("bad_zip", "zip_prefix"),
        Satisfies("bad_latitude", latitude.isNotNull() & latitude.between(-90, 90)),
        Satisfies(
            "bad_longitude", longitude.isNotNull() & longitude.between(-180, 180)
        ),
        Satisfies("placeholder_point", (latitude != 0) | (longitude != 0)),
    ]


def aggregate_zip_prefixes(valid_points: DataFrame) -> DataFrame:
    """Return each zip prefix's median coordinates over distinct points and most frequent state.

    Unlike means, medians are robust to outliers such as swapped or mistyped coordinates.
    """
    points = materialize(
        count_rows_per_key(valid_points, ["zip_prefix", *COORDINATES]), "points"
    )
    return (
        points.groupBy("zip_prefix")
        .agg(F.sum("row_count").alias("row_count"), count("*").alias("point_count"))
        .join(exact_medians(points, ["zip_prefix"], COORDINATES), "zip_prefix")
        .join(
            get_mode_per_group(valid_points, ["zip_prefix"], "state"),
            "zip_prefix",
            "left",
        )
    )


def build_city_corrections(
    geolocation: DataFrame, max_edit_distance: int = 2
) -> DataFrame:
    """Map each city name to its zip prefix's most frequent name if within `max_edit_distance`."""
    spelling_counts = count_rows_per_key(
        geolocation.withColumnRenamed("geolocation_zip_code_prefix", "zip_prefix"),
        ["zip_prefix", "geolocation_city"],
    ).filter(isnotnull("zip_prefix"))
    cities = materialize(
        spelling_counts.withColumn("city", city_name("geolocation_city"))
        .filter(isnotnull("city"))
        .groupBy("zip_prefix", "city")
        .agg(F.sum("row_count").alias("row_count")),
        "cities",
    )
    canonical = get_mode_per_group(cities, ["zip_prefix"], "city", "row_count").toDF(
        "zip_prefix", "main"
    )
    is_match = levenshtein("city", "main") <= max_edit_distance
    return (
        lookup_join(cities, canonical, ["zip_prefix"])
        .withColumn("repaired_city", when(is_match, col("main")).otherwise(col("city")))
        .withColumn("is_repaired", col("repaired_city") != col("city"))
        .drop("main")
    )


def silver_geolocation(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Write one location and state per zip prefix, and quarantine invalid geolocation points.

    Addresses can be joined to this table without fan-out.
    """
    lake = lake or Lakehouse.scratch(spark)
    points = standardize_points(read_raw(spark, data_dir, GEOLOCATION))
    valid, rejected = validate(points, point_rules())
    tables = {
        "geolocation": aggregate_zip_prefixes(valid),
        quarantine_name("geolocation"): rejected,
    }
    return lake.write_all(SILVER, tables)["geolocation"]


def city_spelling_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy match misspelled city names to the most frequent name in their zip prefix.

    Standardization only normalizes accents and case; this mapping also corrects typos.
    """
    return build_city_corrections(read_raw(spark, data_dir, GEOLOCATION))
