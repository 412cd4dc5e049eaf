"""Tests for incremental batch loads, including failure recovery and reruns."""

from datetime import date

import pytest

from orderlake.changes.cdc import CustomerReplica
from orderlake.changes.current_orders import (
    CurrentOrders,
    batch_rollback,
    silver_orders_upsert,
)
from orderlake.changes.customer_history import StateHistory, scd2_incremental_merge
from orderlake.gold.customers import gold_customer_dimension, open_customer_dimension
from orderlake.plans.incremental import (
    gold_incremental_refresh,
    medallion_incremental_run,
)
from orderlake.plans.sales_load import SalesLoad
from orderlake.sources.raw import read_raw
from orderlake.sources.schemas import CUSTOMER_FEED
from orderlake.storage.lakehouse import BRONZE, GOLD, SILVER
from tests.records import make_customer_change, customer, item, order
from tests.support import (
    assert_same_rows,
    at,
    get_commit_history,
    counted_reads,
    query_expected_result,
    query_duckdb,
    collect_sorted_rows,
    stopped_at,
)

LATEST_ORDERS_SQL = """
    SELECT * FROM raw_orders WHERE order_id IS NOT NULL AND {condition}
    QUALIFY record_no = max(record_no) OVER (PARTITION BY order_id)
"""


def test_late_update_does_not_restore_deleted_customer(spark, shop, lake):
    changes = [
        make_customer_change(2, "c", "2024-01-01", "AA", 1, op="D"),
        make_customer_change(1, "c", "2024-02-01", "BB", 2),
    ]
    feed = read_raw(spark, shop(customer_feed=changes), CUSTOMER_FEED)
    for batch_no in (1, 2):
        CustomerReplica(lake).apply(feed.filter(feed.batch_no == batch_no), batch_no)
    customers = CustomerReplica(lake).table.read()
    assert collect_sorted_rows(customers.select("customer_state", "is_deleted")) == [
        (None, True)
    ]


def test_late_change_rewrites_only_affected_scd2_versions(spark, shop, lake):
    changes = [
        make_customer_change(1, "c", "2024-01-01", "AA", 1),
        make_customer_change(2, "c", "2024-03-01", "aa", 1),
        make_customer_change(3, "c", "2024-04-01", "CC", 1),
        make_customer_change(4, "other", "2024-01-01", "AA", 1),
        make_customer_change(5, "c", "2024-02-01", "BB", 2),
    ]
    scd2_incremental_merge(spark, shop(customer_feed=changes), lake)
    assert collect_sorted_rows(StateHistory(lake).dimension.read_batch(2)) == [
        ("c", "AA", at("2024-01-01"), at("2024-02-01"), False),
        ("c", "AA", at("2024-03-01"), at("2024-04-01"), False),
        ("c", "BB", at("2024-02-01"), at("2024-03-01"), False),
    ]


def test_rollback_reverts_batches_and_is_idempotent(spark, messy_dir, lake):
    first_result = batch_rollback(spark, messy_dir, lake, batch_no=3).toArrow()
    batch_rollback(spark, messy_dir, lake, batch_no=10)
    commits_before = get_commit_history(lake)
    assert_same_rows(batch_rollback(spark, messy_dir, lake, batch_no=3), first_result)
    assert get_commit_history(lake) == commits_before
    assert batch_rollback(spark, messy_dir, lake, batch_no=77).isEmpty()
    expected = query_duckdb(
        messy_dir, LATEST_ORDERS_SQL.format(condition="batch_no NOT IN (3, 10)")
    )
    assert_same_rows(lake.read(SILVER, "current_orders"), expected)
    assert lake.read(BRONZE, "raw_orders").count() == 150


def test_upsert_after_rollback_reports_correct_row_count(spark, shop, lake):
    records = [
        order("a", None, batch_no=1),
        order("b", None, batch_no=2),
        order("c", None, batch_no=3),
    ]
    silver_orders_upsert(spark, shop(orders=records[:2]), lake)
    CurrentOrders(lake).withdraw(2)
    merge_stats = silver_orders_upsert(spark, shop(orders=records), lake)
    assert collect_sorted_rows(merge_stats.select("batch_no", "table_rows")) == [
        (1, 1),
        (2, 2),
        (3, 2),
    ]


def test_surrogate_keys_are_unique_and_stable_across_loads(spark, messy_dir, lake):
    with stopped_at("customer_dimension", 3):
        gold_customer_dimension(spark, messy_dir, lake)
    initial_keys = collect_sorted_rows(
        open_customer_dimension(lake).read().select("customer_id", "customer_key")
    )
    dimension = gold_customer_dimension(spark, messy_dir, lake)
    final_keys = dict(
        collect_sorted_rows(dimension.select("customer_id", "customer_key"))
    )
    assert initial_keys and set(initial_keys) < final_keys.items()
    assert len(set(final_keys.values()) - {None}) == len(final_keys)
    expected = query_expected_result(
        gold_customer_dimension, messy_dir, "customer_dimension_members"
    )
    assert_same_rows(dimension.drop("customer_key"), expected)


def test_refresh_rewrites_affected_dates_and_deletes_empty_dates(spark, shop, lake):
    orders = [
        order(order_id, f"2024-01-0{day}", batch_no=1)
        for day, order_id in enumerate("abc", start=1)
    ]
    items = [item(order_id, "1", batch_no=1) for order_id in "abc"]
    data_dir = shop(
        orders=[*orders, order("a", "2024-01-09", batch_no=2)],
        order_items=[*items, item("b", "5", batch_no=2)],
    )
    mart = gold_incremental_refresh(spark, data_dir, lake)
    states = {
        sales_date.day: state
        for sales_date, state in collect_sorted_rows(
            mart.select("sales_date", "refresh_state")
        )
    }
    assert states == {2: "changed", 3: "same", 9: "new"}
    sales_table = lake.stored_table(GOLD, "sales_daily")
    assert [
        row[0].day
        for row in collect_sorted_rows(sales_table.read_batch(sales_table.last_batch()))
    ] == [2, 9]


def test_late_parent_records_and_corrections_update_quarantine(spark, shop, lake):
    tables = {
        "customers": [
            {"customer_id": "c", "batch_no": 1},
            {"customer_id": "late", "batch_no": 2},
        ],
        "orders": [
            order("a", "2024-01-01", batch_no=1),
            order("b", "2024-01-02", batch_no=1, customer_id="late"),
            *[order(None, "2024-01-02", batch_no=1)] * 2,
            order("a", None, batch_no=2),
        ],
        "order_items": [item("a", "1", batch_no=1), item("b", "2", batch_no=1)],
    }

    def load_through_batch(batch_no: int) -> list[list]:
        input_tables = {
            name: [row for row in rows if row["batch_no"] <= batch_no]
            for name, rows in tables.items()
        }
        sales = medallion_incremental_run(spark, shop(**input_tables), lake)
        load = SalesLoad(lake)
        quarantined = [
            entity.quarantine.read().select("order_id")
            for entity in (load.orders, load.items)
        ]
        return [
            [row[0] for row in collect_sorted_rows(df)] for df in (sales, *quarantined)
        ]

    assert load_through_batch(1) == [[date(2024, 1, 1)], [None, None, "b"], ["b"]]
    assert load_through_batch(2) == [[date(2024, 1, 2)], [None, None, "a"], ["a"]]
    assert collect_sorted_rows(lake.read(GOLD, "finished_batches").select("batch")) == [
        ("1",),
        ("2",),
    ]

    tables["order_items"].append(item("b", "3", batch_no=0))
    load_through_batch(2)
    assert collect_sorted_rows(lake.read(GOLD, "sales_daily")) == [
        (date(2024, 1, 2), 1, 1, 3)
    ]


def test_batch_looks_up_affected_orders_and_existing_items_once(spark, shop, lake):
    tables = {
        "customers": [customer("c")],
        "orders": [order("a", "2024-01-01"), order("b", "2024-01-01")],
        "order_items": [item("a", "1"), item("b", "2")],
    }
    medallion_incremental_run(spark, shop(**tables), lake)
    existing_files = SalesLoad(lake).items.valid.read().inputFiles()
    tables["order_items"].append(item("a", "5", batch_no=1))
    with counted_reads() as read_counts:
        sales = medallion_incremental_run(spark, shop(**tables), lake)
    assert collect_sorted_rows(sales) == [(date(2024, 1, 1), 2, 2, 7)]
    assert {read_counts[file] for file in existing_files} == {1}
    # New items are read twice: once for their order IDs and once for the merge.
    new_files = lake.table(BRONZE, "order_items").read_batch(1).inputFiles()
    assert {read_counts[file] for file in new_files} == {2}


@pytest.mark.parametrize("large_from", [0, 2**30])
def test_only_previously_valid_items_are_subtracted_from_sales(
    spark, shop, lake, monkeypatch, large_from
):
    monkeypatch.setattr("orderlake.storage.tables.LARGE_TABLE_BYTES", large_from)
    edge_case_items = [
        item(None),
        item("a", number=None),
        item("unknown"),
        item("", "8"),
        item("", "8"),
    ]
    data_dir = shop(
        customers=[customer("c"), customer(None), customer("c", batch_no=2)],
        orders=[
            *[order(order_id, "2024-01-01") for order_id in ("a", "", None)],
            *[order("a", "2024-02-01", batch_no=1)] * 2,
        ],
        order_items=[
            *edge_case_items,
            item("a", "1", 1),
            item("a", "-2", 2),
            *[
                record | {"batch_no": 1}
                for record in (*edge_case_items, item("a", None, 1), item("a", "4", 2))
            ],
        ],
    )
    sales = medallion_incremental_run(spark, data_dir, lake)
    assert collect_sorted_rows(sales) == [
        (date(2024, 1, 1), 1, 1, 8),
        (date(2024, 2, 1), 1, 1, 4),
    ]
    quarantined = (
        SalesLoad(lake).items.quarantine.read().select("order_id", "order_item_id")
    )
    assert collect_sorted_rows(quarantined) == [
        *[(None, 1)] * 2,
        *[("a", None)] * 2,
        ("a", 1),
        ("unknown", 1),
    ]
