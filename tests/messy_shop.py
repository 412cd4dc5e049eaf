"""Generate a small shop dataset with frequent and varied data quality issues.

All rows, including the deliberately corrupted text, are synthetic. Values come from small pools
to force duplicate keys and tied timestamps. Each key is skewed, with one value covering about
a third of the rows, and record numbers are independent of batch order.
"""

import random
from collections.abc import Sequence
from datetime import datetime, timedelta

from orderlake.sources.schemas import CSV_SOURCES, ORDERS, PRODUCTS, Source
from tests.support import at

BATCHES = (-1, 2, 3, 10)
AMOUNTS = ("10.00", "10.01", "19.99", "0.00", "-10.00", "99999999.99", None)
ZIPS = (
    "01234",
    "1234",
    " 1234-000 ",
    "99999",
    "123456",
    "12a",
    "-5",
    "7",
    "",
    "1234\n",
    None,
)
STATES = ("AA", "aa ", "BB", " bb", "CC", "\tCC", "all", "", " ", None)
CITIES = (
    "Sao Joao",
    "São  João",
    " SA\u0303O JOAO ",
    "sao joa",
    "so jo",
    "Rio",
    " ",
    None,
)
STATUSES = (
    "delivered",
    " Delivered",
    "shipped",
    "CANCELED ",
    "unavailable",
    "lost",
    "",
    None,
)
CATEGORIES = ("casa", " Casa ", "livros", "sem_nome", "home", "unknown", "", None)
NUMERIC_STRINGS = (
    "12",
    " 007 ",
    "350.0",
    "350.",
    "1,5",
    "-1",
    "9999999999",
    "12\n",
    "\u0661",
    "",
    None,
)
COMMENTS = (
    'Said "no",\nthen  left\\',
    " \n ",
    "\ta\U0001f600\u00a0b ",
    "x" * 3000,
    "",
    None,
)
EVENT_TYPES = (
    *(
        "product_view",
        "add_to_cart",
        " Add_To_Cart",
        "checkout",
        "purchase",
        "PURCHASE ",
    ),
    *("return_request", "search", "", None),
)
PAYLOADS = (
    '{"device":"phone","quantity":2}',
    ' {"query":"caf\\u00e9 \\"x\\"","reason":"","Device":"tv"} ',
    '{"device":7,"query":["a"],"reason":null,"quantity":"3"}',
    '{"quantity":2.0,"more":{"device":"tv"}}',
    '{"quantity":2147483648}',
    '{"quantity":-2147483648}',
    '{"device":"phone"} extra',
    '{"device":"phone"},{"device":"tv"}',
    "{'device':'phone'}",
    '{"device":"ph',
    '[{"device":"phone"}]',
    "{}",
    "null",
    "",
    None,
)


class RandomDataGenerator(random.Random):
    def key(self, prefix: str, cardinality: int) -> str | None:
        """Return an ID skewed toward one hot key, occasionally null, empty or malformed."""
        draw = self.random()
        if draw < 0.1:
            return self.choice(
                [None, None, "", " ", f"{prefix.upper()}1", f"{prefix}2 "]
            )
        return f"{prefix}{0 if draw < 0.4 else self.randrange(cardinality)}"

    def moment(self) -> datetime:
        """Return a timestamp at or near a half-hour, hour, day, week or month boundary."""
        days = self.choice([0, 0, 0, 1, 1, 6, 7, 29, 30, 31, 58, 59, 60, 364, 365])
        seconds = self.choice([0, 0, 0.5, 1800, 3600, 3600.001, 5400.001, 86399.999])
        return at("2023-01-01") + timedelta(days, seconds)

    def maybe(self, value: object) -> object:
        return None if self.random() < 0.15 else value

    def address(self, prefix: str) -> dict:
        return {
            f"{prefix}_zip_code_prefix": self.choice(ZIPS),
            f"{prefix}_city": self.choice(CITIES),
            f"{prefix}_state": self.choice(STATES),
        }

    def numbered(self, rows: list[dict]) -> list[dict]:
        record_numbers = self.sample(range(-50, 5000), len(rows))
        return [
            {**row, "record_no": record_no, "batch_no": self.choice(BATCHES)}
            for row, record_no in zip(rows, record_numbers, strict=True)
        ]

    def redelivered(self, rows: list[dict]) -> list[dict]:
        rows_with_duplicates = (
            rows + self.choices(rows, k=len(rows) // 5) + rows[:1] * (len(rows) // 3)
        )
        return self.sample(rows_with_duplicates, len(rows_with_duplicates))


def generate_messy_tables(seed: int) -> dict:
    """Generate tables and landing files as arguments for `write_shop_dataset`."""
    rng = RandomDataGenerator(seed)
    tables = {
        "orders": rng.numbered([_make_order(rng) for _ in range(150)]),
        "customers": rng.numbered([_make_customer(rng) for _ in range(40)]),
        "order_items": rng.numbered([_make_item(rng) for _ in range(300)]),
        "order_payments": rng.numbered([_make_payment(rng) for _ in range(150)]),
        "order_reviews": rng.numbered([_make_review(rng) for _ in range(120)]),
        "products": [_make_product(rng, i) for i in range(14)],
        "sellers": [{"seller_id": f"s{i}", **rng.address("seller")} for i in range(12)],
        "geolocation": [_point(rng) for _ in range(250)],
        "category_translation": [
            {
                "product_category_name": local_name,
                "product_category_name_english": english_name,
            }
            for local_name, english_name in (
                ("casa", "home"),
                ("livros", "books"),
                (" Casa ", "never"),
            )
        ],
        "customer_feed": rng.redelivered(
            [_make_customer_change(rng, seq) for seq in range(0, 450, 3)]
        ),
        "web_events": rng.redelivered(
            [_make_event(rng, event_id) for event_id in range(500)]
        ),
    }
    return {**tables, "landing": _build_landing_files(rng, tables)}


def _make_order(rng: RandomDataGenerator) -> dict:
    timestamps = {name: rng.maybe(rng.moment()) for name in ORDERS.schema.names[3:]}
    ids = {"order_id": rng.key("o", 50), "customer_id": rng.key("c", 24)}
    return {**ids, "order_status": rng.choice(STATUSES), **timestamps}


def _make_customer(rng: RandomDataGenerator) -> dict:
    ids = {"customer_id": rng.key("c", 20), "customer_unique_id": rng.key("v", 40)}
    return {**ids, **rng.address("customer")}


def _make_item(rng: RandomDataGenerator) -> dict:
    return {
        "order_id": rng.key("o", 55),
        "order_item_id": rng.maybe(rng.choice([1, 1, 2, 3, rng.randrange(30)])),
        "product_id": rng.key("p", 16),
        "seller_id": rng.key("s", 11),
        "shipping_limit_date": rng.maybe(rng.moment()),
        "price": rng.choice(AMOUNTS),
        "freight_value": rng.choice(AMOUNTS),
    }


def _make_payment(rng: RandomDataGenerator) -> dict:
    return {
        "order_id": rng.key("o", 60),
        "payment_sequential": rng.maybe(rng.randrange(3)),
        "payment_type": rng.choice(["card", " CARD", "wallet", "unknown", " ", None]),
        "payment_installments": rng.maybe(rng.randrange(-1, 4)),
        "payment_value": rng.choice(AMOUNTS),
    }


def _make_review(rng: RandomDataGenerator) -> dict:
    return {
        "review_id": rng.key("r", 8),
        "order_id": rng.key("o", 55),
        "review_score": rng.maybe(rng.randrange(7)),
        "review_comment_title": rng.choice(COMMENTS),
        "review_comment_message": rng.choice(COMMENTS),
        "review_creation_date": rng.maybe(rng.moment()),
        "review_answer_timestamp": rng.maybe(rng.moment()),
    }


def _make_product(rng: RandomDataGenerator, index: int) -> dict:
    numeric_fields = {
        name: rng.choice(NUMERIC_STRINGS) for name in PRODUCTS.schema.names[2:]
    }
    return {
        "product_id": f"p{index}",
        "product_category_name": rng.choice(CATEGORIES),
        **numeric_fields,
    }


def _point(rng: RandomDataGenerator) -> dict:
    def generate_coordinate(limit: float) -> float | None:
        edge_cases = [
            0.0,
            0.0,
            -0.0,
            1.5,
            limit,
            -limit,
            limit + 0.001,
            float("nan"),
            None,
        ]
        return (
            rng.choice(edge_cases) if rng.random() < 0.5 else rng.randrange(-40, 40) / 4
        )

    coordinates = {
        "geolocation_lat": generate_coordinate(90.0),
        "geolocation_lng": generate_coordinate(180.0),
    }
    return {**rng.address("geolocation"), **coordinates}


def _make_customer_change(rng: RandomDataGenerator, seq: int) -> dict:
    return {
        "change_seq": seq,
        "customer_id": rng.key("c", 24) or "",
        "op": rng.choice("IUUUUDd"),
        "changed_at": rng.moment(),
        "customer_zip_code_prefix": rng.choice(["01234", "01234", None]),
        "customer_city": rng.choice(["Rio", "Rio", "Rio", ""]),
        "customer_state": rng.choice(["AA", "AA", "aa ", "BB", " ", None]),
        "batch_no": rng.choice(BATCHES),
    }


def _make_event(rng: RandomDataGenerator, event_id: int) -> dict:
    event_time = rng.moment() if event_id % 25 else at("1969-12-31 23:59:59")
    delay = timedelta(
        seconds=rng.choice([0, 1, 1, 1, 80000, 86400, 86400.001, -0.001, 900000])
    )
    return {
        "event_id": event_id,
        "event_time": rng.maybe(event_time),
        "received_at": event_time + delay,
        "visitor_id": rng.key("v", 9),
        "customer_id": rng.key("c", 24) if rng.random() < 0.06 else None,
        "event_type": rng.choice(EVENT_TYPES),
        "product_id": rng.key("p", 16),
        "order_id": rng.key("o", 55),
        "payload": rng.choice(PAYLOADS),
    }


def _build_landing_files(rng: RandomDataGenerator, tables: dict) -> dict[str, str]:
    files = {
        f"{source.name}-2024070{part}-000.csv": _render_csv(
            rng, source, tables[source.name][part::2]
        )
        for source in CSV_SOURCES
        if source.name != "sellers"
        for part in range(2)
    }
    columns = ORDERS.schema.names
    sample_orders = tables["orders"][:12]
    return files | {
        "orders-20240702-000 copy+%20[1]é.csv": files["orders-20240700-000.csv"],
        "orders-20240703-000.csv": "\ufeff"
        + _render_csv(rng, ORDERS, sample_orders, columns[::-1]),
        "orders-20240703-001.csv": _render_csv(
            rng, ORDERS, sample_orders, [" ORDER_ID", "x", "", *columns[:4]]
        ),
        "orders-.csv": _render_csv(rng, ORDERS, []),
        "orders-20240704-000.csv.tmp": _render_csv(rng, ORDERS, sample_orders),
        "orders-20240704-000.CSV": _render_csv(rng, ORDERS, sample_orders),
        "archive/orders-20240700-000.csv": _render_csv(rng, ORDERS, sample_orders),
        "day=1/orders-20240700-000.csv": _render_csv(rng, ORDERS, sample_orders),
        "orders-folder.csv/orders-20240700-000.csv": _render_csv(
            rng, ORDERS, sample_orders
        ),
        "memo.csv": '\ufeffnote,note," a, ""b""\nc",\n"one\n\ntwo",x\n\n \nlast\\\n',
    }


def _render_csv(
    rng: RandomDataGenerator,
    source: Source,
    rows: list[dict],
    header: Sequence[str] = (),
) -> str:
    def format_field(value: object) -> str:
        if isinstance(value, datetime):
            invalid_timestamps = ["2023-02-30 10:00:00", "31/07/2024 10:15", "n/a"]
            value = rng.choice([f"{value:%Y-%m-%d %H:%M:%S}"] * 20 + invalid_timestamps)
        text = "" if value is None else str(value)
        if source.name == "customers":
            text = text.replace("\n", "")
        needs_quotes = any(char in text for char in ',"\n') or rng.random() < 0.2
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    lines = [",".join(header or source.schema.names)]
    for row in rows:
        fields = [format_field(row[name]) for name in source.schema.names]
        ragged_rows = [
            fields[:-1],
            fields[:2],
            [*fields, '"late, resent"'],
            [*fields, ""],
        ]
        lines.append(",".join(rng.choice([fields] * 20 + ragged_rows)))
        lines += rng.choice([[]] * 20 + [[""], ["  "], ["\t"], lines[:1], lines[-1:]])
    return "\n".join(lines) + "\n"
