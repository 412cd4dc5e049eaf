"""Tests for the shuffle volume and disk usage of silver jobs and marts."""

from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame

from orderlake.analytics.sql_reports import sql_sales_subtotals
from orderlake.gold.orders import order_fact
from orderlake.gold.payments import payment_mix
from orderlake.gold.products import product_sales
from orderlake.gold.sellers import seller_scorecard
from orderlake.operators import joins
from orderlake.operators.deduplicate import deduplicate, latest
from orderlake.silver.returns import silver_returns
from orderlake.silver.web_events import deduplicate_events
from orderlake.sources.raw import read_raw
from orderlake.sources.schemas import (
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
    WEB_EVENTS,
)
from tests.records import customer, make_web_event, item, order
from tests.support import assert_matches_reference_sql, assert_same_rows


def get_shuffle_row_counts(df: DataFrame, partition_key: str) -> list[int]:
    """Execute a DataFrame and return the row count of each shuffle on the given partition key."""

    def visit(node) -> Iterator[int]:
        node_type = node.getClass().getSimpleName()
        if (
            node_type == "ShuffleExchangeExec"
            and partition_key in node.outputPartitioning().toString()
        ):
            yield node.metrics().apply("shuffleRecordsWritten").value()
        if node_type.endswith("QueryStageExec"):
            yield from visit(node.plan())
        for i in range(node.children().size()):
            yield from visit(node.children().apply(i))

    df.collect()
    return list(visit(df._jdf.queryExecution().executedPlan().executedPlan()))


@pytest.fixture
def records(spark):
    """Return a DataFrame with 2,000 distinct keys, 20 of which appear twice."""
    return spark.range(0, 2020, 1, 4).selectExpr(
        "id % 2000 code", "id record_no", "-id value"
    )


def test_deduplication_shuffles_only_rows_with_duplicate_keys(records):
    assert get_shuffle_row_counts(deduplicate(records, ["code"]), "code") == [40]


@pytest.mark.parametrize("bits", [64, 256])
def test_deduplication_is_exact_regardless_of_bitmap_saturation(
    records, monkeypatch, bits
):
    monkeypatch.setattr(joins, "BITMAP_BITS", bits)
    assert_same_rows(deduplicate(records, ["code"]), latest(records, ["code"]))


def test_only_redelivered_events_are_shuffled(spark, shop):
    data_dir = shop(
        web_events=[make_web_event(n % 200, "search", "2024-01-01") for n in range(205)]
    )
    events = deduplicate_events(read_raw(spark, data_dir, WEB_EVENTS))
    assert get_shuffle_row_counts(events, "event_id") == [5]
    assert events.count() == 200


def test_returns_shuffle_only_items_of_orders_with_return_requests(
    spark, shop, lake, monkeypatch
):
    data_dir = shop(
        orders=[order(str(n)) for n in range(200)],
        order_items=[item(str(n), "1") | {"product_id": "p"} for n in range(200)],
        web_events=[
            make_web_event(1, "return_request", "2024-01-01")
            | {"order_id": "7", "product_id": "p"}
        ],
    )
    monkeypatch.setattr(lake, "write_all", lambda layer, tables: tables)
    returns = silver_returns(spark, data_dir, lake)
    assert get_shuffle_row_counts(returns, "order_item_id") == [1]
    assert_matches_reference_sql(returns, silver_returns, data_dir)


@pytest.mark.parametrize(
    ("mart", "sources"),
    [
        (order_fact, (ORDERS, ITEMS, PAYMENTS, REVIEWS)),
        (payment_mix, (PAYMENTS, ORDERS)),
        (product_sales, (PRODUCTS, ITEMS, ORDERS)),
        (seller_scorecard, (SELLERS, ITEMS, ORDERS, REVIEWS)),
    ],
)
def test_mart_shuffles_each_table_by_order_id_once(
    spark, messy_dir, settings, monkeypatch, mart, sources
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("orderlake.gold.products.materialize", lambda df, purpose: df)
    monkeypatch.setattr("orderlake.gold.products.rank_by_amount", lambda df, *names: df)
    tables = [read_raw(spark, messy_dir, source) for source in sources]
    tables_with_order_id = [table for table in tables if "order_id" in table.columns]
    assert len(get_shuffle_row_counts(mart(*tables), "order_id")) == len(
        tables_with_order_id
    )


def test_subtotals_do_not_reshuffle_customers_per_grouping_level(spark, shop, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    keys = [str(n) for n in range(50)]
    data_dir = shop(
        customers=[customer(key, "SP") for key in keys],
        orders=[order(key, "2024-01-01", key) for key in keys],
        order_items=[item(key) for key in keys],
    )
    assert get_shuffle_row_counts(
        sql_sales_subtotals(spark, data_dir), "customer_id"
    ) == [50, 50, 50]
