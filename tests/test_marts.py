"""Marts and reports on a few records, with results worked out by hand."""

import math
from datetime import date
from decimal import Decimal

import pytest

from orderlake.analytics.sql_reports import (
    sql_analytics,
    sql_sales_subtotals,
    sql_sales_trend,
    sql_top_products,
)
from orderlake.gold.custom import gold_domain_mart
from orderlake.gold.customers import gold_customer_spend
from orderlake.gold.delivery import gold_delivery_performance, gold_freight_by_distance
from orderlake.gold.orders import gold_order_backlog
from orderlake.gold.payments import gold_payment_mix
from orderlake.gold.products import gold_return_rate
from orderlake.gold.star import gold_star_schema, validate_dimension_keys
from orderlake.silver.enrich import silver_enrich_items
from orderlake.storage.lakehouse import GOLD
from tests.records import make_customer_change, customer, item, order, make_payment
from tests.support import (
    assert_same_rows,
    at,
    query_expected_result,
    create_df,
    collect_sorted_rows,
)

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


@pytest.fixture
def mart(spark, shop, lake):
    """Runs a job on some records, and gives its rows once the catalog is seen to have the same."""

    def build(job, **tables) -> list[tuple]:
        rows = collect_sorted_rows(job(spark, shop(**tables), lake))
        name = f"{lake.schema_name(GOLD)}.{job.__name__.removeprefix('gold_')}"
        assert collect_sorted_rows(spark.table(name)) == rows
        return rows

    return build


def test_an_order_is_overdue_from_the_day_after_its_promise_until_it_closes(mart):
    orders = [
        order(
            "late", "2024-01-01 23:59", promised="2024-01-02", delivered="2024-01-04"
        ),
        order("backdated", "2024-01-02", delivered="2023-12-01"),
        order("open", "2024-01-04"),
        order("dropped", "2024-01-09", order_status=" Canceled"),
    ]
    assert mart(gold_order_backlog, orders=orders) == [
        (date(2024, 1, 1), 1, 0, 1, 0),
        (date(2024, 1, 2), 1, 1, 1, 0),
        (date(2024, 1, 3), 0, 0, 1, 1),
        (date(2024, 1, 4), 1, 1, 1, 0),
    ]


def test_freight_is_banded_by_the_distance_between_median_points(mart):
    points = [("1", 10.0), ("2", 12.0), ("2", 14.0), ("2", 0.0), ("2", 181.0)]
    unplaced, placed = mart(
        gold_freight_by_distance,
        geolocation=[
            {
                "geolocation_zip_code_prefix": prefix,
                "geolocation_lat": 0.0,
                "geolocation_lng": lng,
            }
            for prefix, lng in points
        ],
        sellers=[{"seller_id": "s", "seller_zip_code_prefix": "1"}],
        customers=[customer("c", customer_zip_code_prefix="2")],
        orders=[order("o")],
        order_items=[
            item("o", number=1, seller_id="s", freight_value="8"),
            item("o", number=2, seller_id="s"),
            item("o", number=3, seller_id="unknown"),
        ],
    )
    assert unplaced == (-1, 1, None, 0, None)
    assert placed == (250, 2, pytest.approx(6371 * math.radians(3)), 8, 8.0)


def test_delivery_on_the_promised_day_is_not_late_and_percentiles_are_actual_values(
    mart,
):
    orders = [
        order("same instant", "2024-01-31", delivered="2024-01-31"),
        order(
            "on the day",
            "2024-01-01",
            promised="2024-01-03",
            delivered="2024-01-03 23:59",
        ),
        order("late", "2024-01-01", promised="2024-01-03", delivered="2024-01-04"),
        order("slow", "2024-01-01", delivered="2024-01-12"),
        order("impossible", "2024-01-02", delivered="2024-01-01"),
        order("stranger", "2024-02-01", customer_id="x", delivered="2024-02-02"),
    ]
    assert mart(
        gold_delivery_performance, orders=orders, customers=[customer("c", " sp")]
    ) == [
        (JANUARY, "SP", 4, 4.0, 2, 11, 1, 0.5),
        (FEBRUARY, "UNKNOWN", 1, 1.0, 1, 1, 0, None),
    ]


def test_an_order_paid_in_two_ways_counts_under_both(mart):
    payments = [
        make_payment("a", "20", 1, payment_type=" Card", payment_installments=4),
        make_payment("a", "10", 2, payment_type="card", payment_installments=0),
        make_payment("a", "10", 3, payment_type=""),
        make_payment("b", None, 1, payment_type="card"),
        make_payment("unknown", "99"),
    ]
    orders = [order("a", "2024-01-31 23:59"), order("b", "2024-02-01")]
    assert mart(gold_payment_mix, orders=orders, order_payments=payments) == [
        (JANUARY, "card", 2, 1, 30, 4.0, 0.75),
        (JANUARY, "unknown", 1, 1, 10, None, 0.25),
        (FEBRUARY, "card", 1, 1, 0, None, None),
    ]


def test_a_line_is_returned_once_however_often_that_is_asked(mart):
    asked = [("a", "p"), ("a", "p"), ("a", "not bought")]
    assert mart(
        gold_return_rate,
        products=[{"product_id": "p", "product_category_name": "Livros "}],
        category_translation=[
            {
                "product_category_name": "livros",
                "product_category_name_english": "books",
            }
        ],
        order_items=[
            item("a", "3", 1, product_id="p"),
            item("a", "3", 2, product_id="p"),
            item("b", "4", 1, product_id="p"),
            item("b", None, 2, product_id="unlisted"),
        ],
        web_events=[
            {
                "event_id": n,
                "event_type": "Return_Request",
                "order_id": o,
                "product_id": p,
            }
            for n, (o, p) in enumerate(asked)
        ],
    ) == [("books", 2, 1, 10, 6, 0.5), ("unknown", 1, 0, 0, 0, 0.0)]


def test_a_reassigned_account_takes_its_spend_to_the_new_person(mart):
    owners = [("c", "former"), ("c", "person"), ("d", "person"), ("e", None)]
    assert mart(
        gold_customer_spend,
        customers=[
            customer(account, customer_unique_id=person) for account, person in owners
        ],
        orders=[
            order("a", "2024-01-01"),
            order("b", "2024-02-01", "d"),
            order("x", None, "e"),
        ],
        order_items=[
            item("a", "10", 1, freight_value="2"),
            item("a", "-3", 2),
            item("x", "99"),
        ],
    ) == [("person", 2, 2, 2, 9, 4.5, at("2024-01-01"), at("2024-02-01"))]


def test_subtotals_count_a_returning_customer_once(spark, shop):
    data_dir = shop(
        customers=[customer("c", "sp")],
        orders=[
            order("a", "2024-01-01"),
            order("b", "2024-02-01"),
            order("n", "2024-02-01", None),
        ],
        order_items=[
            item("a", "1", 1),
            item("a", "2", 2),
            item("b", "4"),
            item("n", None),
        ],
    )
    assert collect_sorted_rows(sql_sales_subtotals(spark, data_dir)) == [
        ("2024-01", "SP", 1, 1, 2, 3),
        ("2024-01", "all", 1, 1, 2, 3),
        ("2024-02", "SP", 1, 1, 1, 4),
        ("2024-02", "UNKNOWN", 1, 0, 1, 0),
        ("2024-02", "all", 2, 1, 2, 4),
        ("all", "SP", 2, 1, 3, 7),
        ("all", "UNKNOWN", 1, 0, 1, 0),
        ("all", "all", 3, 1, 4, 7),
    ]


def test_subtotals_count_moved_unknown_and_blank_customers_once(spark, shop):
    buyers = ["moved", "missing", "", None]
    orders = [
        order(f"{who}{n}", f"2024-0{n}-01", who) for who in buyers for n in (1, 2, 3)
    ]
    data_dir = shop(
        customers=[
            customer("moved", "RJ"),
            customer("moved", "all"),
            customer(""),
            customer(None),
        ],
        orders=[
            *orders * 2,
            order(None, "2023-01-01", "moved"),
            order("undated", None, "moved"),
        ],
        order_items=[item(f"{who}{n}") for who in buyers for n in (2, 3, 3)]
        + [item("undated")],
    )
    report = sql_sales_subtotals(spark, data_dir).toArrow()
    assert collect_sorted_rows(report)[-3:] == [
        ("all", "ALL", 2, 1, 2, 2),
        ("all", "UNKNOWN", 6, 2, 6, 6),
        ("all", "all", 8, 3, 8, 8),
    ]
    assert_same_rows(report, query_expected_result(sql_sales_subtotals, data_dir))


def test_top_products_break_ties_by_id(spark, shop):
    sales = [("b", "5"), ("a", "2"), ("a", "3"), ("c", "4.99"), ("unlisted", "9")]
    data_dir = shop(
        products=[{"product_id": name} for name in "abc"],
        orders=[order("o", "2024-03-31 23:59")],
        order_items=[
            item("o", price, n, product_id=name)
            for n, (name, price) in enumerate(sales)
        ],
    )
    assert collect_sorted_rows(sql_top_products(spark, data_dir, top_n=2)) == [
        (JANUARY, "unknown", 1, "a", 2, 5),
        (JANUARY, "unknown", 2, "b", 1, 5),
    ]


def test_the_trend_goes_by_the_calendar_and_not_by_rows(spark, shop):
    revenue = {
        "2023-02-03": "2",
        "2024-01-26": "10",
        "2024-01-27": "20",
        "2024-02-02": "5",
    }
    data_dir = shop(
        orders=[order(day, day) for day in revenue],
        order_items=[item(day, price) for day, price in revenue.items()],
    )
    assert [
        row[1:] for row in collect_sorted_rows(sql_sales_trend(spark, data_dir))
    ] == [
        (2, 2, 2, None, None),
        (10, 10, 10, None, None),
        (20, 30, 30, None, None),
        (5, 25, 5, Decimal(2), 2.5),
    ]


def test_the_last_day_of_grace_is_still_only_slightly_late(spark, shop):
    deliveries = {
        "a": "2024-01-10 23:59",
        "b": "2024-01-13",
        "c": "2024-01-14",
        "d": None,
    }
    scores = [("a", 5), ("a", 2), ("a", 6), ("b", 3), ("c", 1), ("d", 4)]
    data_dir = shop(
        orders=[
            order(o, promised="2024-01-10", delivered=day)
            for o, day in deliveries.items()
        ],
        order_reviews=[
            {"review_id": str(s), "order_id": o, "review_score": s} for o, s in scores
        ],
    )
    assert collect_sorted_rows(sql_analytics(spark, data_dir)) == [
        ("on_time", 1, 2, 3.5, 0.5),
        ("slightly_late", 1, 1, 3.0, 0.0),
        ("unknown", 1, 1, 4.0, 0.0),
        ("very_late", 1, 1, 1.0, 1.0),
    ]


def test_the_star_leads_every_item_to_its_attributes(spark, messy_dir):
    star = gold_star_schema(spark, messy_dir)
    expected = query_expected_result(gold_star_schema, messy_dir, "star_attributes")
    assert_same_rows(star.select(*expected.schema.names), expected)


def test_star_keys_follow_address_versions_and_outlast_later_loads(spark, shop, lake):
    days = ["2024-01-01", "2024-01-02", "2024-01-03", "2024-01-04", "2024-01-06"]
    ops = zip(days[1:], "IUDI", strict=True)
    tables = {
        "customer_feed": [
            make_customer_change(n, "c", day, "AA", op=op)
            for n, (day, op) in enumerate(ops)
        ],
        "orders": [order(day, day) for day in days],
        "order_items": [item(day, product_id="p") for day in days],
    }

    def keys(*products: str) -> list[tuple]:
        data_dir = shop(**tables, products=[{"product_id": name} for name in products])
        return collect_sorted_rows(
            gold_star_schema(spark, data_dir, lake).select(
                "order_id", "product_key", "customer_key"
            )
        )

    first = keys("p")
    before, opened, unchanged, deleted, reopened = (row[2] for row in first)
    assert before == deleted == -1 and 0 < opened == unchanged != reopened > 0
    assert {row[1] for row in keys("a")} == {-1}
    assert keys("a", "b", "p") == first and first[0][1] > 0
    assert [
        lake.read(GOLD, f"dim_{name}").count() for name in ("date", "product", "seller")
    ] == [6, 4, 1]


def test_a_fact_key_without_a_member_is_refused(spark):
    fact, sellers = (
        create_df(spark, "seller_key long", keys) for keys in ([(1,), (2,)], [(1,)])
    )
    with pytest.raises(ValueError, match="dim_seller has 0 members with the key 2"):
        validate_dimension_keys(fact, {"seller": sellers})


@pytest.fixture
def plan_of(spark, messy_dir, lake, settings, monkeypatch):
    """The plan of the table that a job writes, when no side of any join is small."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    monkeypatch.setattr(lake, "write", lambda layer, name, rows: rows)
    return lambda job, **options: (
        job(spark, messy_dir, lake, **options)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )


def test_a_mart_reads_only_the_tables_that_its_grain_needs(plan_of):
    by_category = plan_of(gold_domain_mart)
    by_route = plan_of(gold_domain_mart, grain=["same_state"])
    assert (
        by_category.count("SortMergeJoin") == 2
        and "product_category_name" in by_category
    )
    assert (
        by_route.count("SortMergeJoin") == 3 and "product_category_name" not in by_route
    )


def test_enrichment_shuffles_each_dimension_once_for_its_join(plan_of):
    lines = plan_of(silver_enrich_items).splitlines()
    shuffles = {
        line[line.index("Exchange") :] for line in lines if "- Exchange hash" in line
    }
    assert len(shuffles) <= 13
