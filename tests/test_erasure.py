"""Tests for erasing the PII of closed accounts. All personal data here is synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from orderlake.changes.customer_history import scd2_incremental_merge
from orderlake.changes.erasure import (
    PII_COLUMNS,
    customer_erasure,
    list_folders_to_purge,
)
from orderlake.storage.lakehouse import BRONZE, Lakehouse
from tests.support import get_commit_history, collect_sorted_rows, stopped_at


def make_customer_change(
    seq: int, customer_id: str, op: str, city: str | None = None, batch_no: int = 0
) -> dict:
    return {
        "change_seq": seq,
        "customer_id": customer_id,
        "op": op,
        "changed_at": f"2024-01-{seq:02}",
        "customer_city": city,
        "batch_no": batch_no,
    }


TABLES = {
    "customer_feed": [
        *[make_customer_change(1, "gone", "I", "private city")] * 2,
        make_customer_change(2, "gone", "D", batch_no=1),
        make_customer_change(4, "back", "I", "Backville"),
        make_customer_change(3, "back", "D", batch_no=1),
        make_customer_change(5, "typo", "d"),
    ],
    "customers": [
        {
            "customer_id": "gone",
            "customer_unique_id": "private person",
            "customer_state": "",
        },
        {"customer_id": "GONE", "customer_city": "Elsewhere"},
        {"customer_id": None, "customer_city": "Nowhere"},
        {"customer_id": "back", "customer_city": "Backville"},
    ],
    "orders": [
        {"order_id": "moved", "customer_id": "gone"},
        {"order_id": "moved", "customer_id": "typo"},
        {"order_id": None, "customer_id": "gone"},
    ],
    "order_reviews": [
        {
            "order_id": "moved",
            "review_score": 2,
            "review_comment_message": "private words",
        },
        {"order_id": None, "review_comment_title": "Fine"},
    ],
    "web_events": [
        *[{"event_id": 1, "customer_id": "gone", "visitor_id": "private browser"}] * 2,
        {"event_id": 2, "customer_id": "typo", "visitor_id": "v2", "payload": "{}"},
    ],
}

EXPECTED_REPORT = [
    ("raw_customer_feed", 6, 3, 2, 1),
    ("raw_customers", 4, 1, 2, 3),
    ("raw_order_reviews", 2, 1, 1, 1),
    ("raw_web_events", 3, 2, 2, 2),
]


def find_folders_containing(lake: Lakehouse, text: str) -> set[str]:
    files = Path(lake.root.removeprefix("file:")).rglob("*.parquet")
    contents = {file: str(pq.ParquetFile(file).read().to_pylist()) for file in files}
    return {
        f"file:{file.parent}" for file, content in contents.items() if text in content
    }


@pytest.mark.parametrize("stop", [("raw_customer_feed", 1), ("raw_web_events", None)])
def test_no_file_contains_erased_values_after_failure_and_retry(
    spark, shop, lake, stop
):
    data_dir = shop(**TABLES)
    with stopped_at(*stop):
        customer_erasure(spark, data_dir, lake)
    assert (
        collect_sorted_rows(customer_erasure(spark, data_dir, lake)) == EXPECTED_REPORT
    )
    assert find_folders_containing(lake, "Backville") and not find_folders_containing(
        lake, "private"
    )
    reviews = lake.read(BRONZE, "raw_order_reviews").select("order_id", "review_score")
    assert collect_sorted_rows(reviews) == [(None, None), ("moved", 2)]

    commits_before = get_commit_history(lake)
    assert (
        collect_sorted_rows(customer_erasure(spark, data_dir, lake)) == EXPECTED_REPORT
    )
    assert (
        get_commit_history(lake) == commits_before and list_folders_to_purge(lake) == []
    )


def test_later_account_closure_rewrites_tables_and_lists_old_versions_to_purge(
    spark, shop, lake
):
    customer_erasure(spark, shop(**TABLES), lake)
    feed = [*TABLES["customer_feed"], make_customer_change(6, "back", "D", batch_no=2)]
    events = [
        *TABLES["web_events"],
        {"event_id": 3, "customer_id": "back", "payload": "private"},
    ]
    post_closure_dir = shop(**{**TABLES, "customer_feed": feed, "web_events": events})
    assert collect_sorted_rows(customer_erasure(spark, post_closure_dir, lake)) == [
        ("raw_customer_feed", 7, 6, 3, 0),
        ("raw_customers", 4, 2, 3, 2),
        ("raw_order_reviews", 2, 1, 1, 1),
        ("raw_web_events", 4, 3, 3, 2),
    ]
    for source in PII_COLUMNS:
        bronze_table = spark.table(f"{lake.schema_name(BRONZE)}.{source.raw_table}")
        assert "Backville" not in str(bronze_table.collect())
    assert find_folders_containing(lake, "Backville") <= set(
        list_folders_to_purge(lake)
    )
    assert not find_folders_containing(lake, "private")


def test_scd2_merge_does_not_restore_erased_values(spark, shop, lake):
    feed = [
        {**make_customer_change(1, "gone", "I"), "customer_state": "XX"},
        {**make_customer_change(2, "stays", "I"), "customer_state": "YY"},
    ]
    post_closure_dir = shop(
        customer_feed=[*feed, make_customer_change(3, "gone", "D", batch_no=1)]
    )
    for data_dir in (shop(customer_feed=feed), post_closure_dir):
        customer_erasure(spark, data_dir, lake)
    history = scd2_incremental_merge(spark, post_closure_dir, lake).select(
        "customer_id", "state"
    )
    assert collect_sorted_rows(history) == [("gone", None), ("stays", "YY")]
    assert lake.read(BRONZE, "raw_customer_feed").count() == 3
