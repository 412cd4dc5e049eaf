"""Silver sellers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from orderlake.functions.text import normalize_code, zip_prefix
from orderlake.operators.deduplicate import get_mode_per_group
from orderlake.operators.joins import lookup_join
from orderlake.silver.places import standardize_points
from orderlake.sources.raw import read_raw
from orderlake.sources.schemas import GEOLOCATION, SELLERS
from orderlake.storage.lakehouse import SILVER, Lakehouse


def standardize_sellers(sellers: DataFrame) -> DataFrame:
    """Return each seller with a normalized `zip_prefix` and `state`."""
    return sellers.select(
        "seller_id",
        zip_prefix("seller_zip_code_prefix").alias("zip_prefix"),
        normalize_code("seller_state").alias("state"),
    )


def check_addresses(addresses: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Validate each row's `state` against the most common geolocation state for its zip prefix."""
    state_by_zip = get_mode_per_group(
        standardize_points(geolocation), ["zip_prefix"], "state"
    )
    address_status = (
        when(isnull("zip_prefix"), "bad_zip")
        .when(isnull("reference_state"), "unknown_zip")
        .when(isnull("state"), "missing_state")
        .when(col("state") != col("reference_state"), "state_conflict")
        .otherwise("ok")
    )
    joined = lookup_join(
        addresses, state_by_zip.toDF("zip_prefix", "reference_state"), ["zip_prefix"]
    )
    return joined.withColumn("address_check", address_status)


def silver_sellers(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Write the silver sellers table, flagging addresses that conflict with geolocation data."""
    sellers = standardize_sellers(read_raw(spark, data_dir, SELLERS))
    validated = check_addresses(sellers, read_raw(spark, data_dir, GEOLOCATION))
    return (lake or Lakehouse.scratch(spark)).write(SILVER, "sellers", validated)
