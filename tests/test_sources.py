"""Tests for CSV file discovery, loading and restoration. Malformed lines are synthetic."""

import csv
import io
import random
from pathlib import Path

import pytest

from orderlake.bronze.drift import bronze_schema_evolution, csv_header_drift
from orderlake.quality.profile import (
    csv_directory_profile,
    csv_header_inventory,
    profile_csv,
)
from orderlake.sources.archive import LINES_SCHEMA, restore_files, restore_landing
from orderlake.sources.headers import read_headers
from orderlake.sources.landing import find_files, load_orders
from orderlake.sources.records import RECORD_POSITION, read_records
from tests.messy_shop import generate_messy_tables
from tests.support import (
    at,
    get_final_plan,
    create_df,
    collect_sorted_rows,
    write_files,
)

SMALL_PARTITION_CONF = {
    "spark.sql.files.maxPartitionBytes": "150",
    "spark.sql.files.openCostInBytes": "0",
}


def test_load_orders_applies_declared_schema(spark, tmp_path):
    write_files(
        tmp_path, {"any name.txt": "whatever\no1,c1,delivered,2024-07-01 10:00:00\n"}
    )
    orders = load_orders(spark, tmp_path / "any name.txt", single_file=True)
    assert orders.dtypes == [
        ("order_id", "string"),
        ("customer_id", "string"),
        ("order_status", "string"),
        ("order_purchase_timestamp", "timestamp"),
        ("order_approved_at", "timestamp"),
        ("order_delivered_carrier_date", "timestamp"),
        ("order_delivered_customer_date", "timestamp"),
        ("order_estimated_delivery_date", "timestamp"),
    ]
    assert collect_sorted_rows(orders) == [
        ("o1", "c1", "delivered", at("2024-07-01 10:00"), *[None] * 4)
    ]


def test_load_orders_keeps_malformed_lines_with_nulls(spark, tmp_path):
    lines = [
        *("", "  ", "customer_id,order_id"),
        '"",,"a, ""b"" \\",2024-02-30 10:00:00,2024-07-01 10:00:00',
        "o2, C2 ,new,31/07/2024 10:15,,,,,extra,extra",
        "o3,c3,new,2024-07-01,2024-07-01T12:00:00.25+02:00",
        *("", "customer_id,order_id"),
    ]
    folder = write_files(tmp_path, {"orders-1.csv": "\r\n".join(lines)})
    assert [row[:5] for row in collect_sorted_rows(load_orders(spark, folder))] == [
        (None, None, 'a, "b" \\', None, at("2024-07-01 10:00")),
        ("customer_id", "order_id", None, None, None),
        ("o2", " C2 ", "new", None, None),
        ("o3", "c3", "new", at("2024-07-01"), at("2024-07-01 10:00:00.25")),
    ]


def test_load_orders_reads_top_level_order_files_or_glob_matches(spark, tmp_path):
    names = [
        "orders-1.csv",
        "orders-2.csv",
        "orders-3.csv.tmp",
        "old/orders-4.csv",
        "memo.csv",
    ]
    folder = write_files(tmp_path, {name: f"header\n{name}\n" for name in names})

    def get_loaded_files(path: str) -> list[str]:
        return [row[0] for row in collect_sorted_rows(load_orders(spark, path))]

    assert get_loaded_files(folder) == names[:2]
    assert get_loaded_files(f"{folder}/*/orders-*.csv") == ["old/orders-4.csv"]


@pytest.mark.parametrize("name", ["absent.csv", "absent-*.csv"])
@pytest.mark.parametrize("single_file", [False, True])
def test_file_not_found_error_includes_path(spark, tmp_path, name, single_file):
    with pytest.raises(FileNotFoundError) as exc_info:
        load_orders(spark, tmp_path / name, single_file)
    assert str(tmp_path / name) in str(exc_info.value)


def test_single_file_mode_rejects_directory(spark, tmp_path):
    with pytest.raises(ValueError, match="is a folder"):
        load_orders(spark, tmp_path, single_file=True)


@pytest.mark.parametrize("min_lines", [1, 10_000])
def test_files_are_restored_byte_for_byte(
    spark, messy_dir, lake, monkeypatch, min_lines
):
    monkeypatch.setattr("orderlake.sources.archive.MIN_STRETCH_LINES", min_lines)
    monkeypatch.setattr("orderlake.sources.archive.STRETCHES_PER_TASK", 25)
    location = restore_landing(spark, messy_dir, workspace=lake.staging_folder())
    folder = Path(location.removeprefix("file:"))
    files = [file for file in folder.rglob("[!.]*") if file.is_file()]
    restored = {
        str(file.relative_to(folder)): file.read_bytes().decode() for file in files
    }
    assert restored == generate_messy_tables(seed=1)["landing"]


def test_line_number_gaps_do_not_increase_chunk_count(spark, tmp_path):
    lines = [("a", i * i, f"{i:X}") for i in range(50_000)]
    restore_files(create_df(spark, LINES_SCHEMA.toDDL(), lines), str(tmp_path))
    assert (tmp_path / "files/a").read_text().split() == [
        f"{i:X}" for i in range(50_000)
    ]
    assert len(list(tmp_path.glob("stretches/*/part-*"))) == 3


def test_restore_rejects_path_traversal(spark, shop):
    with pytest.raises(ValueError, match="leads out"):
        restore_landing(spark, shop(landing={"../escape.csv": "a\n"}))


def test_profile_matches_csv_reader_across_file_splits(spark, tmp_path, settings):
    settings(SMALL_PARTITION_CONF)
    rng = random.Random(11)
    tokens = ["a", "long field", ",", ',"', '"', '""', "\n", "\n", "\r\n", " ", "\\"]
    files = {f"{i}.csv": "h" + "".join(rng.choices(tokens, k=500)) for i in range(4)}
    files |= {
        "only header.csv": '\ufeffa,a,," b,c"\n',
        "one field.csv": 'h\n"' + "line\n" * 150,
    }

    def build_expected_profile(name: str) -> tuple:
        header, *records = csv.reader(io.StringIO(files[name], newline=""))
        return name, len(records), records.count([]), len(header), header

    folder = write_files(
        tmp_path, {**files, "zero.csv": "", "sub/deep.csv": "a\n", "x.CSV": "a\n"}
    )
    expected = [*map(build_expected_profile, sorted(files)), ("zero.csv", 0, 0, 0, [])]
    assert [tuple(row) for row in profile_csv(spark, folder).collect()] == expected


def test_profile_rejects_duplicate_file_names(spark, tmp_path):
    folder = write_files(tmp_path, {"monday/a.csv": "h\n", "tuesday/a.csv": "h\n"})
    with pytest.raises(ValueError, match="same name: a.csv"):
        profile_csv(spark, f"{folder}/*/a.csv")


def test_reassembles_multiline_records_across_blocks(spark, tmp_path, settings):
    settings(SMALL_PARTITION_CONF)
    rng = random.Random(2)
    multi_block_field = '"' + "many\n" * 90 + '"'
    fields = [
        "plain",
        '"a,b"',
        '"two\nlines"',
        '"gap\n\n ""q""\n"',
        multi_block_field,
        '5" x',
    ]
    records = [f"{i},{rng.choice(fields)},{rng.choice(fields)}" for i in range(20)]
    text = '\n \nid,"split\nheader"\n' + "".join(f"{record}\n \n" for record in records)
    files = find_files(spark, write_files(tmp_path, {"reviews.csv": text}))
    assert [
        row.record
        for row in read_records(spark, files).orderBy(RECORD_POSITION).collect()
    ] == records


def test_rejects_unclosed_quote_exceeding_max_record_bytes(spark, tmp_path, settings):
    settings(SMALL_PARTITION_CONF)
    files = find_files(spark, write_files(tmp_path, {"a.csv": 'h\n"' + "line\n" * 200}))
    with pytest.raises(Exception, match="A quote is left open in .*a.csv"):
        read_records(spark, files, max_record_bytes=300).collect()


def test_reads_single_line_records_without_shuffle(spark, tmp_path):
    files = find_files(spark, write_files(tmp_path, {"a.csv": 'h\n"a,b"\n#c\uffffd\n'}))
    records = read_records(spark, files).drop(RECORD_POSITION)
    assert collect_sorted_rows(records) == [("a.csv", '"a,b"'), ("a.csv", "#c\uffffd")]
    assert "Exchange" not in get_final_plan(records)


def test_only_files_with_multiline_fields_use_slow_path(spark, tmp_path):
    files = find_files(
        spark, write_files(tmp_path, {"a.csv": "h\nplain\n", "b.csv": 'h\n"x\ny"\n'})
    )
    records = read_records(spark, files)
    assert collect_sorted_rows(records.drop(RECORD_POSITION)) == [
        ("a.csv", "plain"),
        ("b.csv", '"x\ny"'),
    ]
    assert [
        Path(file).name for file in records.inputFiles() if file.endswith(".csv")
    ] == ["a.csv"]


def test_long_header_field_is_not_truncated(spark, shop):
    long_name = "x" * 140_000
    data_dir = shop(landing={"orders-1.csv": f"{long_name},order_id\n,o1\n"})
    assert csv_directory_profile(spark, data_dir).first().column_names == [
        long_name,
        "order_id",
    ]
    assert csv_header_inventory(spark, data_dir).count() == 2
    assert csv_header_drift(spark, data_dir).first().unexpected_columns == [long_name]
    assert bronze_schema_evolution(spark, data_dir).first().order_id == "o1"


def test_unterminated_header_error_includes_file_name(spark, tmp_path):
    files = find_files(spark, write_files(tmp_path, {"open.csv": '"' + "line\n" * 200}))
    with pytest.raises(Exception, match="header of .*open.csv cannot be read"):
        read_headers(spark, files, max_field_chars=300).collect()


def test_colon_in_file_name_raises_descriptive_error(spark, tmp_path, shop):
    files = {"orders-10:30.csv": "h\no1\n"}
    with pytest.raises(ValueError, match="colon .*orders-10:30.csv"):
        load_orders(spark, write_files(tmp_path / "landing", files))
    with pytest.raises(ValueError, match="colon .*orders-10:30.csv"):
        restore_landing(spark, shop(landing=files))
