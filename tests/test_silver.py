"""Tests for silver job side outputs: quarantine tables and raw malformed payloads."""

import pytest
from pyspark.sql.functions import col

from orderlake.quality.orders import check_orders_quality
from orderlake.silver.customers import silver_customers
from orderlake.silver.items import silver_order_items
from orderlake.silver.orders import silver_orders
from orderlake.silver.payments import silver_order_payments
from orderlake.silver.places import city_spelling_repair, silver_geolocation
from orderlake.silver.products import silver_products
from orderlake.silver.returns import silver_returns
from orderlake.silver.reviews import silver_order_reviews
from orderlake.silver.web_events import silver_web_events
from orderlake.sources.raw import read_raw
from orderlake.sources.schemas import CUSTOMERS
from orderlake.storage.lakehouse import SILVER
from tests.support import assert_same_rows, collect_sorted_rows

QUARANTINE_CASES = [
    (silver_customers, "customers", "customers", [{}, {}], [["null_customer_id"]] * 2),
    (
        silver_order_items,
        "order_items",
        "order_items",
        [{"order_id": "o", "price": "0", "freight_value": "-1"}],
        [["null_order_item_id", "unknown_product", "unknown_seller", "bad_freight"]],
    ),
    (
        silver_order_payments,
        "order_payments",
        "order_payments",
        [
            {"order_id": "x", "payment_sequential": 1},
            {"order_id": "o", "payment_value": "1"},
        ],
        [["null_payment_sequential"], ["unknown_order", "bad_value"]],
    ),
    (
        silver_order_reviews,
        "order_reviews",
        "order_reviews",
        [{"order_id": "o", "review_id": "r1"}, {"order_id": "o", "review_id": "r2"}],
        [["bad_score"]] * 2,
    ),
    (
        silver_geolocation,
        "geolocation",
        "geolocation",
        [{"geolocation_lat": 0.0, "geolocation_lng": 0.0}],
        [["bad_zip", "placeholder_point"]],
    ),
    (
        silver_returns,
        "returns",
        "web_events",
        [{"event_id": 1, "event_type": "return_request", "order_id": "o"}] * 2,
        [["null_product_id"]],
    ),
]


@pytest.mark.parametrize(
    ("job", "table", "source", "rows", "reasons"), QUARANTINE_CASES
)
def test_rejects_are_quarantined_with_reasons(
    spark, shop, lake, job, table, source, rows, reasons
):
    job(spark, shop(orders=[{"order_id": "o"}], **{source: rows}), lake)
    table_name = f"{lake.schema_name(SILVER)}.{table}"
    assert spark.table(table_name).isEmpty()
    failures = collect_sorted_rows(
        spark.table(f"{table_name}_quarantine").select("failed_rules")
    )
    assert [failed_rules for (failed_rules,) in failures] == reasons


def test_silver_orders_is_idempotent_and_passes_key_checks(spark, messy_dir, lake):
    first_run = silver_orders(spark, messy_dir, lake).toArrow()
    assert_same_rows(silver_orders(spark, messy_dir, lake), first_run)
    customers = read_raw(spark, messy_dir, CUSTOMERS)
    assert set(
        check_orders_quality(lake.read(SILVER, "orders"), customers).values()
    ) == {0}


def test_duplicate_translation_key_fails_before_any_write(spark, shop, lake):
    data_dir = shop(
        products=[{"product_id": "p", "product_category_name": "casa"}],
        category_translation=[{"product_category_name": "casa"}] * 2,
    )
    with pytest.raises(Exception, match="The category translation repeats the key"):
        silver_products(spark, data_dir, lake)
    assert lake.stored_tables() == []


def test_preserves_raw_text_of_malformed_payloads(spark, shop, lake):
    # The truncated payload is synthetic test data.
    payloads = ['{"device":"tv"}', '{"device":"t']
    events = [{"event_id": i, "payload": payload} for i, payload in enumerate(payloads)]
    silver_web_events(spark, shop(web_events=events), lake)
    stored = lake.read(SILVER, "web_events").select(
        "event_id", "device", "malformed_payload"
    )
    assert collect_sorted_rows(stored) == [(0, "tv", None), (1, None, payloads[1])]


def test_payload_with_very_long_numbers_is_not_malformed(spark, shop):
    digits = "1234" * 300
    payload = f'{{"ignored": {digits}.{digits}, "quantity": {digits}, "device": "\\"{digits}"}}'
    event = silver_web_events(
        spark, shop(web_events=[{"event_id": 1, "payload": payload}])
    ).first()
    assert (event.payload_ok, event.quantity, event.device) == (
        True,
        None,
        f'"{digits}',
    )


def test_city_edit_distance_counts_characters_not_bytes(spark, shop):
    cities = ["москва", "москва", "масква", "маскво", "мазкво"]
    points = [
        {"geolocation_zip_code_prefix": "1", "geolocation_city": city}
        for city in cities
    ]
    repairs = city_spelling_repair(spark, shop(geolocation=points)).filter(
        col("is_repaired")
    )
    mapping = dict(collect_sorted_rows(repairs.select("city", "repaired_city")))
    assert mapping == dict.fromkeys(cities[2:4], cities[0])
