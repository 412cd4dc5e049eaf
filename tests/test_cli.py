"""Tests for the CLI, run against the shared test SparkSession."""

import re
from pathlib import Path

import pytest

from orderlake import cli
from orderlake.jobs import all_jobs
from tests.support import collect_sorted_rows, write_files


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def run_cli(*args: object) -> tuple[int, str]:
        exit_code = cli.main([str(arg) for arg in args])
        captured = capsys.readouterr()
        return exit_code, (captured.out + captured.err).replace(" ", "")

    return run_cli


@pytest.fixture
def landing(tmp_path) -> str:
    files = {
        "orders-1.csv": "a,b\no1,c1,new,2024-07-01 10:00:00\no2,c9\n",
        "order_items-1.csv": "a\no1,1,p,s,,12.50,1\n",
        "customers-1.csv": "a\nc1\n",
    }
    return write_files(tmp_path / "landing", files)


def test_jobs_command_lists_all_jobs(run):
    exit_code, output = run("jobs")
    assert (exit_code, len(output.splitlines())) == (0, len(all_jobs()))


def test_files_are_profiled_and_checked(run, landing):
    assert "|orders-1.csv|2|0|2|[a,b]|" in run("profile", landing)[1]
    assert "|orders-1.csv|2|0|0|0|1|" in run("check-orders", landing, landing)[1]


def test_loaded_tables_can_be_queried_with_parameterized_sql(run, landing, lake):
    lake_args = ["--root", lake.root, "--prefix", lake.prefix]
    assert "|orders|1|2|2|" in run("ingest", landing, *lake_args)[1]
    assert "|2024-07-01|1|1|12.50|" in run("full-load", landing, *lake_args)[1]
    statement = (
        "SELECT gross_revenue * :factor FROM IDENTIFIER(:gold || '.sales_daily')"
    )
    assert "|25.00|" in run("sql", statement, "--set", "factor=2", *lake_args)[1]


def test_ingested_files_can_feed_incremental_run(run, landing, lake, tmp_path):
    lake_args = ["--root", lake.root, "--prefix", lake.prefix]
    assert run("export-raw", tmp_path / "too early", *lake_args)[0] == 2
    run("ingest", landing, *lake_args)
    assert "|raw_orders|2|" in run("export-raw", tmp_path / "raw", *lake_args)[1]
    expected_row = "|2024-07-01|1|1|12.50|"
    assert (
        expected_row
        in run("run", "medallion_incremental_run", tmp_path / "raw", *lake_args)[1]
    )
    assert expected_row in run("compact", "gold", "sales_daily", *lake_args)[1]


def test_job_accepts_parameters_and_writes_output(spark, run, shop, tmp_path):
    events = [
        {"event_id": minute, "visitor_id": "v", "event_time": f"2024-01-01 10:{minute}"}
        for minute in (10, 15, 21)
    ]
    output_dir = tmp_path / "sessions"
    run(
        "run",
        "web_sessions",
        shop(web_events=events),
        "--set",
        "gap=5",
        "--output",
        output_dir,
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(output_dir)).select("event_count")
    ) == [(1,), (2,)]


def test_invalid_arguments_print_error_and_exit_nonzero(run, tmp_path):
    assert run("profile", tmp_path / "absent")[0] == 2
    assert run("run", "no_such_job", tmp_path)[0] == 2
    exit_code, output = run("run", "web_sessions", tmp_path, "--set", "pause=5")
    assert exit_code == 2 and "gap" in output


def test_docs_list_all_jobs():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert set(re.findall(r"^### \[(\w+)\]", jobs_doc, re.MULTILINE)) == set(all_jobs())
