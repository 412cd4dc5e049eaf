"""Boundary tests for history tables, audits and web analytics, with hand-computed expected results."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from orderlake.analytics.visits import web_funnel, web_sessions
from orderlake.audit.arrivals import order_volume_anomalies
from orderlake.audit.reconcile import payment_reconciliation
from orderlake.audit.restatements import sales_restatement_history
from orderlake.changes.cdc import cdc_feed_audit
from orderlake.changes.customer_history import scd2_point_in_time
from orderlake.changes.status_history import order_status_history
from orderlake.quality.drift import batch_drift_report
from tests.records import (
    make_customer_change,
    make_web_event,
    item,
    order,
    make_payment,
)
from tests.support import at, collect_sorted_rows


def test_point_in_time_join_includes_change_at_purchase_timestamp(spark, shop):
    feed = [
        make_customer_change(1, "c", "2024-01-01", "AA"),
        make_customer_change(2, "c", "2024-02-01", "BB"),
        make_customer_change(3, "c", "2024-02-01", "CC"),
        make_customer_change(4, "c", "2024-03-01", None, op="D"),
    ]
    timestamps = [
        "2023-12-31",
        "2024-01-31 23:59:59.999999",
        "2024-02-01",
        "2024-03-01",
        None,
    ]
    data_dir = shop(
        customer_feed=feed,
        orders=[order(str(n), ts) for n, ts in enumerate(timestamps)],
    )
    addresses_df = scd2_point_in_time(spark, data_dir).select(
        "order_id", "has_version", "customer_state"
    )
    assert collect_sorted_rows(addresses_df) == [
        ("0", False, None),
        ("1", True, "AA"),
        ("2", True, "CC"),
        ("3", False, None),
        ("4", False, None),
    ]


def test_reverting_to_earlier_status_starts_new_step(spark, shop):
    statuses = ["created", " ", "CREATED ", "shipped", "created"]
    records = [
        order("o", order_status=status, batch_no=n) for n, status in enumerate(statuses)
    ]
    assert collect_sorted_rows(order_status_history(spark, shop(orders=records))) == [
        ("o", 1, "created", None, 2, 0, 3, False),
        ("o", 2, "shipped", "created", 1, 3, 4, False),
        ("o", 3, "created", "shipped", 1, 4, None, True),
    ]


def test_cdc_audit_evaluates_changes_in_sequence_order(spark, shop):
    changes = [(1, 1, "I"), (1, 1, "I"), (3, 1, "D"), (2, 2, "I"), (4, 2, "U")]
    feed = [
        make_customer_change(seq, "c", "2024-01-01", None, batch_no, op)
        for seq, batch_no, op in changes
    ]
    assert collect_sorted_rows(cdc_feed_audit(spark, shop(customer_feed=feed))) == [
        (1, 3, 2, 1, 0, 1, 0, 0, 0),
        (2, 2, 2, 1, 1, 0, 1, 1, 1),
    ]


def test_funnel_allows_equal_timestamps_but_stops_at_midnight_or_skipped_step(
    spark, shop
):
    steps = ["product_view", "add_to_cart", "checkout", "purchase"]
    visits = {
        "at once": ["01 10:00"] * 4,
        "early checkout": ["01 10:00", "01 10:02", "01 10:01", "01 10:03"],
        "overnight": ["01 23:59", "02 00:00", "02 00:01", "02 00:02"],
    }
    events = [
        make_web_event(
            10 * visitor_index + n, steps[n], f"2024-01-{ts}", visitor=visitor
        )
        for visitor_index, (visitor, timestamps) in enumerate(visits.items())
        for n, ts in enumerate(timestamps)
    ]
    assert collect_sorted_rows(web_funnel(spark, shop(web_events=events))) == [
        (date(2024, 1, 1), 3, 2, 1, 1, 1 / 3)
    ]


def test_gap_of_exactly_thirty_minutes_continues_session(spark, shop):
    timestamps = ["2024-01-01 23:45", "2024-01-02 00:15", "2024-01-02 00:45:00.001"]
    events = [make_web_event(n, "search", ts) for n, ts in enumerate(timestamps)]
    sessions_df = web_sessions(spark, shop(web_events=events)).select(
        "session_start", "event_count"
    )
    assert collect_sorted_rows(sessions_df) == [
        (at(timestamps[0]), 2),
        (at(timestamps[2]), 1),
    ]


@pytest.mark.parametrize(
    ("count", "flag"), [(1, "low"), (2, "normal"), (12, "normal"), (13, "high")]
)
def test_order_count_at_anomaly_threshold_is_normal(spark, shop, count, flag):
    days = [date(2024, 1, 1) + timedelta(n) for n in range(29)]
    purchase_dates = [*days[:28] * 6, *days[28:] * count]
    orders = [order(str(n), str(day)) for n, day in enumerate(purchase_dates)]
    assert collect_sorted_rows(order_volume_anomalies(spark, shop(orders=orders)))[
        -2:
    ] == [
        (days[27], 6, None, "warmup"),
        (days[28], count, 6.0, flag),
    ]


def test_payment_reconciliation_tolerates_one_cent_difference(spark, shop):
    paid_amounts = {
        "a": "9.98",
        "b": "9.99",
        "c": "10.01",
        "d": "10.02",
        "f": "1",
        "g": "1",
    }
    data_dir = shop(
        orders=[order(order_id) for order_id in "abcdef"],
        order_items=[
            item(order_id, "4", n, freight_value="1")
            for order_id in "abcde"
            for n in (1, 2)
        ],
        order_payments=[
            make_payment(order_id, value) for order_id, value in paid_amounts.items()
        ],
    )
    outcomes_df = payment_reconciliation(spark, data_dir).select(
        "order_id", "difference", "outcome"
    )
    assert collect_sorted_rows(outcomes_df) == [
        ("a", Decimal("-0.02"), "underpaid"),
        ("b", Decimal("-0.01"), "matched"),
        ("c", Decimal("0.01"), "matched"),
        ("d", Decimal("0.02"), "overpaid"),
        ("e", -10, "no_payment"),
        ("f", 1, "no_items"),
        ("g", 1, "no_order"),
    ]


def test_month_with_no_remaining_orders_is_restated_to_zero_once(spark, shop):
    data_dir = shop(
        orders=[
            order("o", "2024-01-31", batch_no=1),
            order("o", "2024-02-01", batch_no=2),
        ],
        order_items=[item("o", "10", batch_no=1), item("o", "7", batch_no=5)],
    )
    assert collect_sorted_rows(sales_restatement_history(spark, data_dir)) == [
        (1, date(2024, 1, 1), 1, 10, 10),
        (2, date(2024, 1, 1), 0, 0, -10),
        (2, date(2024, 2, 1), 1, 10, 10),
        (5, date(2024, 2, 1), 1, 7, -3),
    ]


def test_drift_equals_total_variation_distance(spark, shop):
    batches = {1: ["a", "b"], 2: ["A", "b", "a", "b"], 3: ["a", "a", "new", None]}
    orders = [
        order("o", order_status=s, batch_no=n)
        for n, statuses in batches.items()
        for s in statuses
    ]
    drift_df = batch_drift_report(spark, shop(orders=orders)).filter(
        "column_name = 'order_status'"
    )
    assert [row[2:] for row in collect_sorted_rows(drift_df)] == [
        (1, 2, 0.0, 2, None),
        (2, 4, 0.0, 0, 0.0),
        (3, 4, 0.25, 1, 0.5),
    ]
