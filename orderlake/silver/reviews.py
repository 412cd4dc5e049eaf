"""Silver reviews: the latest valid review for each order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnotnull, max_by, struct, when

from orderlake.functions.text import single_line
from orderlake.operators.deduplicate import deduplicate
from orderlake.operators.rules import (
    FAILED_RULES,
    IS_VALID,
    ForeignKey,
    Satisfies,
    apply_rules,
    build_key_rules,
)
from orderlake.sources.raw import read_raw
from orderlake.sources.schemas import ORDERS, REVIEWS
from orderlake.storage.lakehouse import Lakehouse


def has_valid_score() -> Column:
    """Return a condition that is true for scores from 1 to 5, and false otherwise or for null."""
    return isnotnull("review_score") & col("review_score").between(1, 5)


def check_reviews(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Validate the keys, order reference and score of each review's latest record."""
    rules = [
        *build_key_rules(REVIEWS.keys),
        ForeignKey("unknown_order", "order_id", orders),
        Satisfies("bad_score", has_valid_score()),
    ]
    return apply_rules(deduplicate(reviews, REVIEWS.keys), rules)


def get_latest_reviews(validated: DataFrame) -> DataFrame:
    """Keep each order's most recently answered valid review and collapse its text to one line.

    Each invalid review is grouped separately so that all of them are retained for quarantine.
    """
    sort_key = struct("review_answer_timestamp", "record_no")
    latest_reviews = validated.groupBy(
        "order_id", when(~col(IS_VALID), col("record_no"))
    ).agg(
        max_by(struct(*validated.columns), sort_key).alias("final"),
        count_if(IS_VALID).alias("review_count"),
    )
    return latest_reviews.select("final.*", "review_count").select(
        "order_id",
        "review_id",
        "review_score",
        single_line("review_comment_title").alias("title"),
        single_line("review_comment_message").alias("message"),
        col("review_answer_timestamp").alias("answered_at"),
        "review_count",
        "record_no",
        "batch_no",
        FAILED_RULES,
        IS_VALID,
    )


def silver_order_reviews(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Write the latest valid review for each order and quarantine invalid reviews."""
    lake = lake or Lakehouse.scratch(spark)
    validated = check_reviews(
        read_raw(spark, data_dir, REVIEWS), read_raw(spark, data_dir, ORDERS)
    )
    stored = lake.write_validated("order_reviews", get_latest_reviews(validated))
    return stored.valid.drop("record_no", "batch_no")
