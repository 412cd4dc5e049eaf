"""Data quality rule suites for raw records, and the jobs that apply them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, lower, trim

from orderlake.operators.joins import union_by_name
from orderlake.operators.rules import (
    FAILED_RULES,
    ForeignKey,
    NotNull,
    Rule,
    Satisfies,
    Unique,
    apply_rules,
    summarize_rule_failures,
)
from orderlake.sources.raw import read_raw
from orderlake.sources.schemas import (
    CUSTOMERS,
    GEOLOCATION,
    ITEMS,
    ORDERS,
    PAYMENTS,
    REVIEWS,
)
from orderlake.storage.lakehouse import SILVER, Lakehouse

ORDER_STATUSES = (
    "created",
    "approved",
    "invoiced",
    "processing",
    "shipped",
    "delivered",
    "canceled",
    "unavailable",
)


def order_record_rules(customers: DataFrame) -> list[Rule]:
    """Return the rules for raw order records. Order ids need only be unique within a batch."""
    purchased_at = col("order_purchase_timestamp")
    shipped_at = col("order_delivered_carrier_date")
    delivered_at = col("order_delivered_customer_date")
    return [
        NotNull("null_order_id", "order_id"),
        NotNull("null_customer_id", "customer_id"),
        Unique("duplicate_order_id", ["batch_no", "order_id"]),
        ForeignKey("orphan_customer_id", "customer_id", customers),
        Satisfies("unknown_status", lower(trim("order_status")).isin(*ORDER_STATUSES)),
        Satisfies("shipped_before_purchase", shipped_at >= purchased_at),
        Satisfies("delivered_before_shipped", delivered_at >= shipped_at),
    ]


def evaluate_suite(suite: Mapping[str, tuple[DataFrame, Sequence[Rule]]]) -> DataFrame:
    """Count checked and failed rows per table and rule, given `{table name: (df, rules)}`."""
    return union_by_name(
        summarize_rule_failures(df, rules).select(lit(name).alias("table_name"), "*")
        for name, (df, rules) in suite.items()
    )


def orders_rule_violations(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Write the valid and rejected raw order records, and return the rejects' failed rules.

    Unlike `silver_orders`, this validates every record, including superseded ones, as feedback for
    the data producer.
    """
    lake = lake or Lakehouse.scratch(spark)
    rules = order_record_rules(read_raw(spark, data_dir, CUSTOMERS))
    result = lake.write_validated(
        "order_records", apply_rules(read_raw(spark, data_dir, ORDERS), rules)
    )
    return result.rejected.select("record_no", "order_id", "batch_no", FAILED_RULES)


def quality_rule_summary(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Run the standard rule suite on six raw tables and write the failure counts per rule."""
    approved_in_order = col("order_approved_at") >= col("order_purchase_timestamp")
    is_five_digits = col("customer_zip_code_prefix").rlike(r"\A[0-9]{5}\z")
    order_rules = [
        NotNull("order_id_filled", "order_id"),
        Unique("order_id_unique", ["order_id"]),
        ForeignKey(
            "customer_known", "customer_id", read_raw(spark, data_dir, CUSTOMERS)
        ),
        Satisfies("approved_in_order", approved_in_order),
    ]
    item_rules = [
        NotNull("price_filled", "price"),
        Satisfies("price_not_negative", col("price") >= 0),
    ]
    rules_by_source = [
        (ORDERS, order_rules),
        (CUSTOMERS, [Satisfies("zip_format", is_five_digits)]),
        (ITEMS, item_rules),
        (
            PAYMENTS,
            [Satisfies("installments_positive", col("payment_installments") >= 1)],
        ),
        (REVIEWS, [Satisfies("score_in_range", col("review_score").between(1, 5))]),
        (
            GEOLOCATION,
            [Satisfies("latitude_in_range", col("geolocation_lat").between(-90, 90))],
        ),
    ]
    suite = {
        source.raw_table: (read_raw(spark, data_dir, source), rules)
        for source, rules in rules_by_source
    }
    return (lake or Lakehouse.scratch(spark)).write(
        SILVER, "rule_scores", evaluate_suite(suite)
    )
