"""Tests for streaming restarts, out-of-order data and duplicate delivery."""

import pytest

from orderlake.sources.schemas import CUSTOMER_FEED, ORDERS, PAYMENTS, WEB_EVENTS
from orderlake.storage.lakehouse import SILVER
from orderlake.streaming import runner
from orderlake.streaming.carts import AbandonedCartDetector
from orderlake.streaming.customers import process_customer_feed
from orderlake.streaming.order_payments import (
    process_orders_and_payments,
)
from orderlake.streaming.web_traffic import update_web_traffic
from tests.records import make_web_event
from tests.support import at, collect_sorted_rows, write_records


def test_delete_persists_across_restarts(lake, tmp_path):
    for seq, op in [(2, "D"), (1, "I")]:
        change = {"change_seq": seq, "customer_id": "c", "op": op}
        write_records(tmp_path / f"feed/{seq}.parquet", CUSTOMER_FEED, [change])
        assert process_customer_feed(lake, tmp_path / "feed").isEmpty()


def test_payment_matches_late_order_and_uses_latest_correction(lake, tmp_path):
    def process_batch(
        file_name: str, orders: list[dict], amounts: dict[int, str]
    ) -> list[tuple]:
        payments = [
            {
                "order_id": "o",
                "payment_sequential": 1,
                "record_no": record_no,
                "payment_value": amount,
            }
            for record_no, amount in amounts.items()
        ]
        write_records(tmp_path / "orders" / file_name, ORDERS, orders)
        write_records(tmp_path / "payments" / file_name, PAYMENTS, payments)
        matches = process_orders_and_payments(
            lake, tmp_path / "orders", tmp_path / "payments"
        )
        return collect_sorted_rows(
            matches.select("payment_count", "paid_value", "match_state")
        )

    assert process_batch("first", [], {5: "10"}) == [(1, 10, "awaiting_order")]
    assert process_batch("second", [{"order_id": "o"}], {4: "99", 6: "12"}) == [
        (1, 12, "paid")
    ]


def test_web_traffic_drops_duplicates_and_quarantines_late_events(lake, tmp_path):
    on_time = make_web_event(1, "search", "2024-01-01 10:10")
    at_threshold = make_web_event(2, "search", "2024-01-01 10:20", "2024-01-02 10:20")
    too_late = make_web_event(
        3, "search", "2024-01-01 10:20", "2024-01-02 10:20:00.001"
    )
    batches = [[on_time, at_threshold], [on_time, at_threshold, too_late, too_late]]
    for batch_id, events in enumerate(batches):
        write_records(tmp_path / f"events/{batch_id}", WEB_EVENTS, events)
        hourly = update_web_traffic(lake, tmp_path / "events")
    assert collect_sorted_rows(hourly) == [
        (at("2024-01-01 10:00"), "search", 2, 0, at("2024-01-02 10:20"))
    ]
    assert collect_sorted_rows(
        lake.read(SILVER, "web_events_set_aside").select("event_id")
    ) == [(3,)]


def test_cart_is_marked_abandoned_only_after_allowed_lateness(lake, tmp_path):
    def detect_abandoned_carts(file_name: str, *events: dict) -> list[tuple]:
        write_records(tmp_path / "events" / file_name, WEB_EVENTS, events)
        return collect_sorted_rows(
            AbandonedCartDetector(lake).follow(tmp_path / "events").select("event_id")
        )

    assert not detect_abandoned_carts(
        "first",
        make_web_event(1, "add_to_cart", "2024-01-01 10:00", visitor="buyer"),
        make_web_event(2, "add_to_cart", "2024-01-01 10:00"),
        make_web_event(3, "purchase", "2024-01-02 11:00"),
    )
    assert detect_abandoned_carts(
        "second",
        make_web_event(
            4, "purchase", "2024-01-01 11:00", "2024-01-02 11:00", visitor="buyer"
        ),
        make_web_event(5, "add_to_cart", "2024-01-09 10:00"),
    ) == [(2,)]
    for _ in range(2):
        assert collect_sorted_rows(
            AbandonedCartDetector(lake).finish().select("event_id")
        ) == [(2,), (5,)]


def test_processes_delayed_files_and_ignores_old_duplicates(lake, tmp_path):
    for batch_id, day in enumerate([10, 11, 5, 20, 10]):
        cart_event = make_web_event(day, "add_to_cart", f"2024-01-{day:02} 10:00")
        write_records(tmp_path / f"events/{batch_id}", WEB_EVENTS, [cart_event])
        hourly = update_web_traffic(lake, tmp_path / "events")
        AbandonedCartDetector(lake).follow(tmp_path / "events")
    assert [(row[0].day, row[2]) for row in collect_sorted_rows(hourly)] == [
        (5, 1),
        (10, 1),
        (11, 1),
        (20, 1),
    ]
    assert collect_sorted_rows(
        AbandonedCartDetector(lake).finish().select("event_id")
    ) == [(5,), (10,), (11,), (20,)]


def test_purchase_matches_cart_regardless_of_arrival_order(lake, tmp_path):
    def make_shopping_event(event_id: int, event_type: str, visitor: str) -> dict:
        event_time = (
            "2024-01-31 23:50" if event_type == "add_to_cart" else "2024-02-01 00:10"
        )
        return make_web_event(event_id, event_type, event_time, visitor=visitor)

    watermark_event = make_web_event(9, "purchase", "2024-06-01")
    on_time = [
        make_shopping_event(1, "add_to_cart", "a"),
        make_shopping_event(2, "purchase", "b"),
        watermark_event,
    ]
    write_records(tmp_path / "events/1", WEB_EVENTS, on_time)
    assert collect_sorted_rows(
        AbandonedCartDetector(lake).follow(tmp_path / "events").select("event_id")
    ) == [(1,)]
    delayed = [
        make_shopping_event(3, "purchase", "a"),
        make_shopping_event(4, "add_to_cart", "b"),
    ]
    write_records(tmp_path / "events/2", WEB_EVENTS, delayed)
    assert AbandonedCartDetector(lake).follow(tmp_path / "events").isEmpty()


def test_processes_backlog_in_multiple_micro_batches(lake, tmp_path, monkeypatch):
    monkeypatch.setitem(runner.FILE_STREAM_OPTIONS, "maxBytesPerTrigger", "1")
    for seq in (1, 2):
        change = {"change_seq": seq, "customer_id": f"c{seq}", "op": "I"}
        write_records(tmp_path / f"feed/{seq}.parquet", CUSTOMER_FEED, [change])
    assert process_customer_feed(lake, tmp_path / "feed").count() == 2
    assert lake.stored_table(SILVER, "streamed_customers").batches() == ["0", "1"]
