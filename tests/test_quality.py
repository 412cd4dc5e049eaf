"""Tests for key quality checks, the batch quality gate and persisted rule results."""

import pytest

from orderlake.quality.gate import batch_quality_gate
from orderlake.quality.orders import (
    check_order_files,
    check_orders_quality,
    orders_quality_report,
)
from orderlake.quality.suites import orders_rule_violations, quality_rule_summary
from orderlake.storage.lakehouse import BRONZE, SILVER
from tests.support import (
    assert_same_rows,
    get_final_plan,
    create_df,
    collect_sorted_rows,
    stopped_at,
)

CHECK_NAMES = (
    "null_order_id",
    "null_customer_id",
    "duplicate_order_id",
    "orphan_customer_id",
)

CASES = {
    "valid": ([("o1", "c1"), ("o2", "c2")], ["c1", "c2"], (0, 0, 0, 0)),
    "null order id": ([(None, "c1"), ("o2", "c2")], ["c1", "c2"], (1, 0, 0, 0)),
    "repeated order id": ([("o1", "c1"), ("o1", "c2")], ["c1", "c2"], (0, 0, 1, 0)),
    "unknown customer": ([("o1", "c1"), ("o2", "c999")], ["c1"], (0, 0, 0, 1)),
    "no orders": ([], ["c1"], (0, 0, 0, 0)),
    "no customers": ([("o1", "c1"), ("o2", "c2")], [], (0, 0, 0, 2)),
    "two null ids": ([(None, "c1"), (None, "c1")], ["c1"], (2, 0, 1, 0)),
    "an id three times": ([("o1", "c1")] * 3, ["c1"], (0, 0, 2, 0)),
    "shared orphan": ([("o1", "c9"), ("o2", "c9")], ["c1"], (0, 0, 0, 1)),
    "null on both sides": ([("o1", None), ("o2", None)], ["c1", None], (0, 2, 0, 1)),
    "repeated customer": ([("o1", "c1")], ["c1", "c1"], (0, 0, 0, 0)),
    "case differs": ([("o1", "C1"), ("O1", "c1")], ["c1"], (0, 0, 0, 1)),
    "blank ids": ([("", ""), (" ", " ")], [""], (0, 0, 0, 1)),
}


@pytest.mark.parametrize(("orders", "customers", "counts"), CASES.values(), ids=CASES)
def test_counts_null_duplicate_and_orphan_keys(spark, orders, customers, counts):
    report = check_orders_quality(
        create_df(spark, "order_id string, customer_id string", orders),
        create_df(spark, "customer_id string", [(customer,) for customer in customers]),
    )
    assert report == dict(zip(CHECK_NAMES, counts, strict=True))


def test_report_scans_only_key_columns_once_each(spark, messy_dir):
    plan = get_final_plan(orders_quality_report(spark, messy_dir))
    schemas = [
        line.split("ReadSchema: ")[1]
        for line in plan.splitlines()
        if "FileScan" in line
    ]
    assert sorted(schemas) == [
        *["struct<customer_id:string>"] * 2,
        "struct<order_id:string>",
    ]


def test_check_order_files_raises_on_missing_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no-customers"):
        check_order_files(spark, tmp_path, tmp_path / "no-customers")


def test_quality_gate_accepts_or_holds_each_batch_exactly_once(spark, shop, lake):
    def make_batch(batch_no: int, size: int) -> list[dict]:
        return [
            {
                "order_id": f"o{i}",
                "customer_id": "c" if i else None,
                "batch_no": batch_no,
            }
            for i in range(size)
        ]

    def count_by_batch(table: str) -> list[tuple]:
        return collect_sorted_rows(lake.read(BRONZE, table).groupBy("batch_no").count())

    initial_orders = make_batch(1, 20) + make_batch(2, 19)
    with stopped_at("orders_gate_reports", 2):
        batch_quality_gate(spark, shop(orders=initial_orders), lake)
    reports = batch_quality_gate(
        spark, shop(orders=initial_orders + make_batch(3, 40)), lake
    )
    assert collect_sorted_rows(reports.select("batch_no", "passed")) == [
        (1, True),
        (2, False),
        (3, True),
    ]
    assert count_by_batch("orders_accepted") == [(1, 20), (3, 40)]
    assert count_by_batch("orders_held") == [(2, 19)]


def test_every_order_record_is_stored_as_valid_or_rejected_once(spark, messy_dir, lake):
    orders_rule_violations(spark, messy_dir, lake)
    record_numbers = collect_sorted_rows(
        lake.read_validated("order_records").together().select("record_no")
    )
    assert len(record_numbers) == len(set(record_numbers)) == 150


def test_rule_scores_are_stored(spark, messy_dir, lake):
    assert_same_rows(
        quality_rule_summary(spark, messy_dir, lake), lake.read(SILVER, "rule_scores")
    )
