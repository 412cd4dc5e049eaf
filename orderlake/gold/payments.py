"""The payments mart."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull

from orderlake.functions.dates import utc_month
from orderlake.functions.measures import sum_money, safe_divide
from orderlake.silver.current import CurrentRecords
from orderlake.silver.orders import PURCHASED_AT
from orderlake.storage.lakehouse import GOLD, Lakehouse


def payment_mix(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate volume, installments and monthly value share by purchase month and payment type."""
    per_order = (
        payments.repartition("order_id")
        .groupBy("order_id", "payment_type")
        .agg(
            count("*").alias("payments"),
            F.sum("payment_value").alias("value"),
            F.sum("payment_installments").alias("installments"),
            count("payment_installments").alias("with_installments"),
        )
    )
    order_months = orders.filter(isnotnull(PURCHASED_AT)).select(
        "order_id", utc_month(PURCHASED_AT).alias("purchase_month")
    )
    month_total = F.sum("paid_value").over(Window.partitionBy("purchase_month"))
    return (
        per_order.join(order_months, "order_id")
        .groupBy("purchase_month", "payment_type")
        .agg(
            F.sum("payments").alias("payment_count"),
            count("*").alias("order_count"),
            sum_money("value").alias("paid_value"),
            safe_divide(F.sum("installments"), F.sum("with_installments")).alias(
                "avg_installments"
            ),
        )
        .withColumn("value_share", safe_divide("paid_value", month_total))
    )


def gold_payment_mix(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Write the monthly breakdown by payment type to the gold layer."""
    current = CurrentRecords(spark, data_dir)
    mix = payment_mix(current.payments, current.orders)
    return (lake or Lakehouse.scratch(spark)).write(GOLD, "payment_mix", mix)
