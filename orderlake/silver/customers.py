"""Silver customers and identity resolution across accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count, isnotnull, lit

from orderlake.functions.conditions import all_not_null
from orderlake.functions.text import city_name, normalize_code, zip_prefix
from orderlake.operators.components import connected_components, build_star_edges
from orderlake.operators.deduplicate import deduplicate
from orderlake.operators.joins import lookup_join, semi_join
from orderlake.operators.rules import apply_rules, build_key_rules
from orderlake.sources.raw import read_raw
from orderlake.sources.schemas import ADDRESS_COLUMNS, CUSTOMERS, WEB_EVENTS
from orderlake.storage.lakehouse import Lakehouse


def standardize_customers(customers: DataFrame) -> DataFrame:
    """Replace the address columns with standardized `zip_prefix`, `city` and `state` columns."""
    address = {
        "zip_prefix": zip_prefix("customer_zip_code_prefix"),
        "city": city_name("customer_city"),
        "state": normalize_code("customer_state"),
    }
    return customers.withColumns(address).drop(*ADDRESS_COLUMNS)


def check_customers(records: DataFrame) -> DataFrame:
    """Standardize and validate each account's latest record. Only null ids fail validation."""
    accounts = standardize_customers(deduplicate(records, CUSTOMERS.keys))
    return apply_rules(accounts, build_key_rules(CUSTOMERS.keys))


def build_identity_clusters(records: DataFrame, web_events: DataFrame) -> DataFrame:
    """Cluster accounts that are transitively linked by `customer_unique_id` or `visitor_id`.

    Uses all customer records, including superseded ones. A cluster's id is its lowest customer id.
    """
    accounts = records.select("customer_id").filter(isnotnull("customer_id")).distinct()
    sign_ins = web_events.select("customer_id", "visitor_id")
    sign_ins = sign_ins.filter(all_not_null(sign_ins.columns)).distinct()
    edges = build_star_edges(records, "customer_id", "customer_unique_id").unionByName(
        build_star_edges(
            semi_join(sign_ins, accounts, ["customer_id"]), "customer_id", "visitor_id"
        )
    )
    clusters = connected_components(edges).toDF("customer_id", "cluster_id")
    sizes = clusters.groupBy("cluster_id").agg(count("*").alias("cluster_size"))
    return accounts.join(
        lookup_join(clusters, sizes, ["cluster_id"]), "customer_id", "left"
    ).select(
        "customer_id",
        coalesce("cluster_id", "customer_id").alias("cluster_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def silver_customers(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Write each account's latest record to silver with a standardized address.

    Records with a null id are quarantined.
    """
    lake = lake or Lakehouse.scratch(spark)
    validated = check_customers(read_raw(spark, data_dir, CUSTOMERS))
    return lake.write_validated("customers", validated).valid.drop(
        "record_no", "batch_no"
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign one cluster id to all accounts that likely belong to the same buyer.

    Counting clusters instead of accounts avoids double-counting people with multiple accounts.
    """
    return build_identity_clusters(
        read_raw(spark, data_dir, CUSTOMERS), read_raw(spark, data_dir, WEB_EVENTS)
    )
