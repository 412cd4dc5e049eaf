"""Silver payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from orderlake.functions.measures import MONEY, sum_money, safe_divide
from orderlake.functions.text import lower_code, null_to_unknown
from orderlake.operators.deduplicate import deduplicate
from orderlake.operators.joins import lookup_join
from orderlake.operators.rules import (
    IS_VALID,
    ForeignKey,
    Satisfies,
    apply_rules,
    build_key_rules,
)
from orderlake.sources.raw import read_raw
from orderlake.sources.schemas import ORDERS, PAYMENTS
from orderlake.storage.lakehouse import Lakehouse
from orderlake.storage.scratch import materialize


def standardize_payments(payments: DataFrame) -> DataFrame:
    """Normalize the payment type and value, and set installment counts below 1 to null."""
    installments = col("payment_installments")
    return payments.withColumns(
        {
            "payment_type": null_to_unknown(lower_code("payment_type")),
            "payment_installments": when(installments >= 1, installments),
            "payment_value": col("payment_value").cast(MONEY),
        }
    )


def check_payments(records: DataFrame, orders: DataFrame) -> DataFrame:
    """Validate that each payment's latest record has an existing order and a non-negative value."""
    rules = [
        *build_key_rules(PAYMENTS.keys),
        ForeignKey("unknown_order", "order_id", orders),
        Satisfies(
            "bad_value", isnotnull("payment_value") & (col("payment_value") >= 0)
        ),
    ]
    return apply_rules(standardize_payments(deduplicate(records, PAYMENTS.keys)), rules)


def with_order_shares(validated: DataFrame) -> DataFrame:
    """Add the total of each order's valid payments, and each valid payment's share of it."""
    valid = validated.filter(IS_VALID)
    totals = valid.groupBy("order_id").agg(
        sum_money("payment_value").alias("order_paid_value")
    )
    share = when(col(IS_VALID), safe_divide("payment_value", "order_paid_value"))
    return lookup_join(validated, totals, ["order_id"]).withColumn(
        "share_of_order", share
    )


def silver_order_payments(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Write the valid payments to silver, each with its share of the order total.

    Invalid payments are quarantined.
    """
    lake = lake or Lakehouse.scratch(spark)
    validated = check_payments(
        read_raw(spark, data_dir, PAYMENTS), read_raw(spark, data_dir, ORDERS)
    )
    with_shares = with_order_shares(materialize(validated, "payments"))
    return lake.write_validated("order_payments", with_shares).valid.drop(
        "record_no", "batch_no"
    )
