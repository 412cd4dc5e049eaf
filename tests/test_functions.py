"""Edge case tests for column expressions."""

import csv
import io
import itertools
import unicodedata
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, lit

from orderlake.functions.csv_text import keeps_quote_open, opens_quote, split_fields
from orderlake.functions.dates import (
    elapsed_seconds,
    parse_utc,
    time_bucket,
    utc_date,
    utc_month,
)
from orderlake.functions.text import (
    city_name,
    lower_code,
    single_line,
    whole_number,
    zip_prefix,
)
from tests.support import at, create_df, collect_sorted_rows


def apply_to_values(spark, function, values, data_type="string") -> dict:
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return dict(collect_sorted_rows(df.select("value", function("value"))))


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (lower_code, {" Paid ": "paid", "\tx": "\tx", "  ": None, None: None}),
        (
            zip_prefix,
            {"123": "00123", " 12345-000 ": "12345", "123456": None, "1\n": None},
        ),
        (zip_prefix, {"12 -3": None, "-1": None, "": None, None: None}),
        (
            whole_number,
            {" 350.00 ": 350, "007": 7, "350.": None, "-1": None, "1234567890": None},
        ),
        (single_line, {" a\r\n\tB ": "a B", " \n ": None}),
        (
            parse_utc,
            {
                "2024-03-10 02:30:00": at("2024-03-10 02:30"),
                "2023-02-29 00:00:00": None,
            },
        ),
        (
            parse_utc,
            {"31/07/2024 10:15": None, "2024-01-01 24:00:00": None, None: None},
        ),
    ],
)
def test_text_is_standardized(spark, function, cases):
    assert apply_to_values(spark, function, cases) == cases


def test_city_name_strips_accents_in_any_script_and_is_idempotent(spark):
    names = [" São  JOÃO ", "Łódź", "İzmir", "Αθήνα", "서울", "ﬁord", "Hà Nội", "x\ty"]
    names += [unicodedata.normalize("NFD", name) for name in names]

    def normalize_name(name: str) -> str:
        base_chars = [
            c
            for c in unicodedata.normalize("NFD", name)
            if unicodedata.category(c) != "Mn"
        ]
        return " ".join(filter(None, "".join(base_chars).lower().split(" ")))

    normalized = apply_to_values(spark, city_name, [*names, " ", None])
    assert normalized == {name: normalize_name(name) for name in names} | {
        " ": None,
        None: None,
    }
    assert apply_to_values(spark, city_name, normalized.values()) == {
        name: name for name in normalized.values()
    }


def test_date_functions_use_utc_before_and_after_epoch(spark):
    timestamps = [at("1969-12-31 23:59:59.5"), at("2024-03-01 00:10")]

    def evaluate(function) -> list:
        return list(apply_to_values(spark, function, timestamps, "timestamp").values())

    assert evaluate(utc_date) == [date(1969, 12, 31), date(2024, 3, 1)]
    assert evaluate(utc_month) == [date(1969, 12, 1), date(2024, 3, 1)]
    hourly_buckets = evaluate(
        lambda timestamp: time_bucket(timestamp, timedelta(hours=1))
    )
    assert hourly_buckets == [at("1969-12-31 23:00"), at("2024-03-01")]


def test_elapsed_seconds_truncates_toward_zero(spark):
    start = at("2024-01-01 00:00:00.9")
    cases = {
        start + timedelta(seconds=offset): int(offset)
        for offset in (1.9, 0.5, -0.5, -1.9)
    }
    assert (
        apply_to_values(
            spark, lambda end: elapsed_seconds(lit(start), end), cases, "timestamp"
        )
        == cases
    )


def test_split_fields_round_trips_csv_writer_output(spark):
    field_values = [
        "",
        "a",
        " b ",
        '"',
        'say "x"',
        "1,2",
        "two\nlines",
        "c:\\",
        '","',
        'q"' * 20_000,
    ]
    cases = {}
    for fields, quoting in itertools.product(
        itertools.product(field_values, repeat=2), (csv.QUOTE_MINIMAL, csv.QUOTE_ALL)
    ):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerow(fields)
        cases[buffer.getvalue().removesuffix("\r\n")] = list(fields)
    assert (
        apply_to_values(spark, lambda record: split_fields(col(record)), cases) == cases
    )


def test_quote_state_matches_csv_reader_for_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(7)
        for chars in itertools.product('a",', repeat=length)
    ]

    def continues_on_next_line(line: str) -> bool:
        return len(list(csv.reader([f"{line}\n", "next\n"]))) == 1

    quote_opened = apply_to_values(spark, lambda line: opens_quote(col(line)), lines)
    quote_still_open = apply_to_values(
        spark, lambda line: keeps_quote_open(col(line)), lines
    )
    assert quote_opened == {line: continues_on_next_line(line) for line in lines}
    assert quote_still_open == {
        line: continues_on_next_line(f'"x{line}') for line in lines
    }
