"""Tests for ingesting landing files into bronze tables. The malformed lines are synthetic."""

import os
from collections import Counter
from decimal import Decimal

import pytest

from orderlake.bronze.drift import detect_header_drift
from orderlake.bronze.events import bronze_web_events_ingest, ingest_event_files
from orderlake.bronze.export import to_raw_table
from orderlake.bronze.ingest import (
    bronze_malformed_orders,
    ingest_folder,
    ingest_source,
)
from orderlake.bronze.metadata import bronze_metadata, add_ingestion_metadata
from orderlake.bronze.routing import route_files
from orderlake.bronze.watch import ingest_new_files
from orderlake.silver.returns import silver_returns
from orderlake.silver.web_events import silver_web_events
from orderlake.sources.schemas import ORDERS, PAYMENTS, REVIEWS
from orderlake.storage.lakehouse import BRONZE
from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    at,
    counted_reads,
    query_expected_result,
    create_df,
    collect_sorted_rows,
    stopped_at,
    write_files,
)


def test_malformed_records_are_ingested_with_raw_text(lake, tmp_path):
    lines = [
        "header",
        "o1,1,card,2,9.90",
        "o2,x,card,2,free",
        "o3,1",
        'o4,1,card,2,1,"a,b"',
    ]
    folder = write_files(
        tmp_path, {"order_payments-20240708-000.csv": "\n".join(lines)}
    )
    payments = ingest_source(lake, folder, PAYMENTS, at("2024-08-01"))
    columns = [
        "order_id",
        "payment_value",
        "_field_count",
        "_bad_columns",
        "_raw_record",
    ]
    assert collect_sorted_rows(payments.select(*columns)) == [
        ("o1", Decimal("9.90"), 5, [], None),
        ("o2", None, 5, ["payment_sequential", "payment_value"], lines[2]),
        ("o3", None, 2, [], lines[3]),
        ("o4", Decimal("1.00"), 6, [], lines[4]),
    ]
    assert collect_sorted_rows(
        payments.select("_source_file", "_batch_id", "_ingested_at").distinct()
    ) == [("order_payments-20240708-000.csv", "20240708", at("2024-08-01"))]


def test_rerun_ingests_only_new_files(lake, tmp_path):
    def ingest_and_collect_messages(files: dict[str, str]) -> list[tuple]:
        reviews = ingest_source(lake, write_files(tmp_path, files), REVIEWS)
        return collect_sorted_rows(reviews.select("review_comment_message"))

    initial_messages = ingest_and_collect_messages(
        {"order_reviews-1.csv": 'h\nr,o,5,,"a\n\n""b""",,\n'}
    )
    assert initial_messages == ingest_and_collect_messages({}) == [('a\n\n"b"',)]
    assert ingest_and_collect_messages({"order_reviews-2.csv": "h\nr,o,5,,c,,\n"}) == [
        *initial_messages,
        ("c",),
    ]


def test_watcher_ingests_each_file_exactly_once_across_failures(lake, tmp_path):
    inbox = tmp_path / "inbox"
    write_files(
        inbox, {"orders-1.csv": "h\no1\n", "orders-old.csv/orders-0.csv": "h\no0\n"}
    )
    ingest_new_files(lake, inbox, ORDERS)
    write_files(inbox, {"orders-2.csv": "h\no2\n", "orders-1 [copy].csv": "h\no1\n"})
    os.utime(inbox / "orders-2.csv", (86400, 86400))
    with stopped_at("landed_files"):
        ingest_new_files(lake, inbox, ORDERS)
    for _ in range(2):
        orders = ingest_new_files(lake, inbox, ORDERS).select("order_id", "_batch_id")
        assert collect_sorted_rows(orders) == [
            ("o1", "1"),
            ("o1", "1 [copy]"),
            ("o2", "2"),
        ]


def test_row_hashes_match_if_and_only_if_contents_match(spark, shop):
    equivalent_lines = ["o,c", '"o","c",""', "o,c,,,,,,,ninth"]
    distinct_lines = ["o,,c", "oc", '"o,c"', "o,c,null", "o,c,,never", "o,c,,n/a"]
    landing = {
        "orders-7-0.csv": "\n".join(["h", *equivalent_lines, *distinct_lines]),
        "orders-8.csv": "h\no,c",
    }
    rows = bronze_metadata(spark, shop(landing=landing)).toArrow().to_pylist()
    hash_counts = Counter(row["row_hash"] for row in rows)
    assert sorted(hash_counts.values()) == [1] * len(distinct_lines) + [4]
    assert all(row["copy_count"] == hash_counts[row["row_hash"]] for row in rows)
    assert {
        (row["source_file"], row["batch_id"], row["ingested_at"]) for row in rows
    } == {
        ("orders-7-0.csv", "7", at("2024-08-01")),
        ("orders-8.csv", "8", at("2024-08-01")),
    }


def test_ingestion_metadata_preserves_values_and_hashes_at_microsecond_precision(spark):
    rows = [
        (at("2024-01-01 00:00:00.000001"), "a-1.csv"),
        (at("2024-01-01"), "a-1.csv"),
    ]
    with_metadata = add_ingestion_metadata(
        create_df(spark, "moment timestamp, _source_file string", rows)
    )
    assert collect_sorted_rows(
        with_metadata.select("moment", "_source_file")
    ) == sorted(rows)
    assert with_metadata.select("_row_hash").distinct().count() == 2


def test_header_drift_ignores_case_and_whitespace_but_detects_reordering(
    spark, tmp_path
):
    files = {
        "sellers-1.csv": '\ufeff"Seller_ID", seller_zip_code_prefix ,seller_city,seller_state\n',
        "sellers-2.csv": "seller_city,zip,seller_id,zip,seller_city\n",
    }
    missing = ["seller_zip_code_prefix", "seller_state"]
    reordered = ["seller_id", "seller_city"]
    assert collect_sorted_rows(
        detect_header_drift(spark, write_files(tmp_path, files))
    ) == [
        ("sellers-1.csv", "sellers", [], [], [], True),
        ("sellers-2.csv", "sellers", missing, ["zip", "zip"], reordered, False),
    ]


def test_exported_records_are_numbered_in_arrival_order(
    spark, lake, tmp_path, settings
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "100",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    lines = [f"order,customer {i}\n" for i in range(30)]
    files = {
        "orders-9.csv": "".join(["header\n", *lines[:20]]),
        "orders-10.csv": "".join(["header\n", *lines[20:]]),
    }
    orders = to_raw_table(
        ingest_source(lake, write_files(tmp_path, files), ORDERS), ORDERS
    )
    rows = collect_sorted_rows(orders.select("record_no", "customer_id", "batch_no"))
    assert orders.schema.simpleString() == ORDERS.raw_schema.simpleString()
    assert len({row[0] for row in rows}) == 30
    assert [row[1:] for row in rows] == [
        (f"customer {i}", 9 + i // 20) for i in range(30)
    ]


def test_tab_only_line_counts_as_record_or_header(spark, shop):
    data_dir = shop(
        landing={"orders-1.csv": "h\n \n\t\n", "orders-2.csv": "\n \t\nh\n"}
    )
    assert collect_sorted_rows(bronze_malformed_orders(spark, data_dir)) == [
        ("orders-1.csv", "\t", 1, []),
        ("orders-2.csv", "h", 1, []),
    ]
    assert collect_sorted_rows(bronze_metadata(spark, data_dir).select("order_id")) == [
        ("\t",),
        ("h",),
    ]


def test_ingest_accepts_custom_patterns_and_logs_sources_without_files(
    lake, tmp_path, caplog
):
    folder = write_files(tmp_path, {"orders.csv": "h\no1\n"})
    assert ingest_source(lake, folder, ORDERS).isEmpty()
    assert "matches orders-*.csv" in caplog.text
    (orders,) = ingest_folder(lake, folder, [ORDERS], {"orders": "orders.csv"})
    assert collect_sorted_rows(orders.select("order_id")) == [("o1",)]
    assert ingest_new_files(lake, folder, ORDERS, "*.csv").count() == 1
    with pytest.raises(ValueError, match="unknown source 'order'"):
        ingest_folder(lake, folder, [ORDERS], {"order": "*"})


def test_files_are_routed_by_header_and_columns_mapped_by_name(lake, tmp_path):
    files = {
        "a.csv": "\ufeff \nPayment_Value,order_id,x, payment_type\n9.90,o1,,card\nfree,o2,,\n",
        "half.csv": "seller_id,seller_city\ns,Rio\n",
        "two.csv": "seller_id,seller_city,seller_state,payment_type,payment_value,order_id\n",
    }
    for _ in range(2):
        assert collect_sorted_rows(route_files(lake, write_files(tmp_path, files))) == [
            ("a.csv", "order_payments", 2, 5),
            ("half.csv", None, 1, 0),
            ("two.csv", None, 0, 0),
        ]
    payments = lake.read(BRONZE, "order_payments").select(
        "order_id", "payment_value", "_raw_record"
    )
    assert collect_sorted_rows(payments) == [
        ("o1", Decimal("9.90"), None),
        ("o2", None, "free,o2,,"),
    ]
    assert lake.read(BRONZE, "sellers").isEmpty()
    assert lake.read(BRONZE, "missing_sources").count() == 8


def test_event_log_is_ingested_unchanged_after_failure_and_feeds_silver(
    spark, messy_dir, lake, shop
):
    with stopped_at("returns", 1):
        bronze_web_events_ingest(spark, messy_dir, lake)
    events = bronze_web_events_ingest(spark, messy_dir, lake)
    expected = query_expected_result(
        bronze_web_events_ingest, messy_dir, "landed_events"
    )
    assert_same_rows(
        events.filter("source_file LIKE '%.json'").drop("source_file"), expected
    )
    assert_matches_reference_sql(
        silver_web_events(spark, shop(), lake), silver_web_events, messy_dir
    )
    assert_matches_reference_sql(
        silver_returns(spark, messy_dir, lake), silver_returns, messy_dir
    )


def test_invalid_json_event_is_ingested_as_raw_text(lake, tmp_path):
    folder = write_files(
        tmp_path / "log", {"a.json": '{"event_id": 1}\n{"event_id": \n'}
    )
    events = ingest_event_files(lake, folder)["web_events"]
    assert collect_sorted_rows(events.select("event_id", "_raw_record")) == [
        (None, '{"event_id": '),
        (1, None),
    ]


def test_events_and_returns_are_ingested_in_single_pass(spark, lake, tmp_path):
    lines = ['{"event_id": 1}', '{"event_id": 2, "event_type": "return_request"}']
    folder = write_files(tmp_path / "log", {"a.json": "\n".join(lines)})
    with counted_reads() as read_counts:
        tables = ingest_event_files(lake, folder)
    assert [collect_sorted_rows(df.select("event_id")) for df in tables.values()] == [
        [(1,), (2,)],
        [(2,)],
    ]
    assert {read_counts[file] for file in tables["web_events"].inputFiles()} == {0}
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_returns_match_return_request_events_for_edge_case_files(spark, lake, tmp_path):
    def ingest_and_count(file_name: str, *lines: str) -> list[int]:
        tables = ingest_event_files(
            lake, write_files(tmp_path / "log", {file_name: "\n".join(lines)})
        )
        return [
            spark.table(f"{lake.schema_name(BRONZE)}.{table}").count()
            for table in tables
        ]

    # These events, including the malformed ones, are synthetic.
    request_template = '{"event_id": %s, "event_type": " Return_Request "}'
    assert ingest_and_count("empty.json") == [0, 0]
    assert ingest_and_count(
        "none.json", '{"event_id": 1}', '{"event_type": ""}', "{"
    ) == [3, 0]
    assert ingest_and_count(
        "odd.json", *[request_template % event_id for event_id in (2, 2, "null", '"x"')]
    ) == [7, 4]
    with stopped_at("returns"):
        ingest_and_count("stopped.json", request_template % 3)
    assert ingest_and_count("last.json", request_template % 4) == [9, 6]
    requests = lake.read(BRONZE, "web_events").filter("event_type = ' Return_Request '")
    returns = lake.read(BRONZE, "returns")
    assert_same_rows(returns, requests)
