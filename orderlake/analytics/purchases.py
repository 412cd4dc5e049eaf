"""Purchase behaviour: cohort retention and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, isnotnull, lit, months_between

from orderlake.functions.dates import utc_month
from orderlake.functions.measures import safe_divide
from orderlake.gold.customers import get_account_owners
from orderlake.operators.baskets import materialize_basket_entries, find_frequent_pairs
from orderlake.operators.joins import lookup_join
from orderlake.operators.keys import count_rows_per_key
from orderlake.silver.current import CurrentRecords
from orderlake.silver.orders import PURCHASED_AT


def compute_cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute orders, active customers and retention by first-purchase month and months elapsed."""
    account_months = (
        orders.filter(isnotnull(PURCHASED_AT))
        .groupBy("customer_id", utc_month(PURCHASED_AT).alias("month"))
        .agg(count("*").alias("order_count"))
    )
    # In both windows, each partition has at most one row per month.
    active_months = (
        account_months.join(get_account_owners(customers), "customer_id")
        .groupBy("customer_unique_id", "month")
        .agg(F.sum("order_count").alias("order_count"))
        .withColumn(
            "cohort_month",
            F.min("month").over(Window.partitionBy("customer_unique_id")),
        )
    )
    months_since = (
        months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    return (
        active_months.groupBy("cohort_month", months_since)
        .agg(
            F.sum("order_count").alias("order_count"), count("*").alias("active_people")
        )
        .withColumn(
            "cohort_size",
            F.max("active_people").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", safe_divide("active_people", "cohort_size"))
    )


def find_product_pairs(items: DataFrame, min_orders: int = 2) -> DataFrame:
    """Return product pairs that co-occur in at least `min_orders` orders.

    `lift` is the ratio of observed co-occurrence to that expected if purchases were independent.
    """
    basket_entries = materialize_basket_entries(items, "order_id", "product_id")
    pairs = find_frequent_pairs(basket_entries, min_orders).toDF(
        "product_a", "product_b", "pair_orders"
    )
    order_counts = count_rows_per_key(basket_entries, ["item"])
    for side in "ab":
        join_key = f"product_{side}"
        pairs = lookup_join(
            pairs, order_counts.toDF(join_key, f"orders_{side}"), [join_key]
        )
    (total_orders,) = basket_entries.agg(count_distinct("basket")).first()
    lift = safe_divide("pair_orders", "orders_a") * safe_divide(
        lit(total_orders), "orders_b"
    )
    return pairs.withColumn("lift", lift)


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly retention for customer cohorts defined by first-purchase month."""
    current = CurrentRecords(spark, data_dir)
    return compute_cohort_retention(current.orders, current.customers)


def products_bought_together(
    spark: SparkSession, data_dir: str, min_orders: int = 2
) -> DataFrame:
    """Report product pairs that are frequently bought together, with their lift."""
    return find_product_pairs(CurrentRecords(spark, data_dir).items, min_orders)
