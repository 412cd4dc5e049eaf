"""End-to-end tests for pipeline runs and the audits and SQL queries over their output tables."""

from collections.abc import Callable
from datetime import date
from hashlib import md5

import pytest
from pyspark.sql import SparkSession

from orderlake.analytics.sql_reports import (
    run_sql,
    sql_sales_subtotals,
    sql_sales_trend,
)
from orderlake.audit.column_lineage import (
    get_downstream_columns,
    lineage_column_graph,
    get_upstream_columns,
)
from orderlake.audit.reconcile import audit_reconcile
from orderlake.audit.row_lineage import trace_to_files
from orderlake.gold.sales import gold_sales_daily
from orderlake.plans.all_tables import MARTS, SILVER_JOBS, build_all_tables
from orderlake.plans.full_load import full_load, medallion_full_load
from orderlake.plans.incremental import (
    gold_incremental_refresh,
    load_new_files,
    medallion_history_then_files,
    medallion_incremental_run,
)
from orderlake.silver.orders import silver_orders
from orderlake.storage.lakehouse import GOLD, SILVER, Lakehouse
from orderlake.storage.lineage import (
    SOURCE_COLUMNS,
    TARGET_COLUMNS,
    compute_transitive_closure,
)
from tests.support import (
    assert_matches_reference_sql,
    get_commit_history,
    create_df,
    collect_sorted_rows,
    stopped_at,
    write_files,
)


def test_all_loads_refreshes_and_reports_share_one_lakehouse(spark, messy_dir, lake):
    medallion_full_load(spark, messy_dir, lake)
    medallion_incremental_run(spark, messy_dir, lake)
    sql_sales_subtotals(spark, messy_dir, lake)
    commits_before = get_commit_history(lake)
    refreshed_df = gold_incremental_refresh(spark, messy_dir, lake).drop(
        "refresh_state"
    )
    assert_matches_reference_sql(refreshed_df, medallion_history_then_files, messy_dir)
    revenue_columns = ["sales_date", "gross_revenue"]
    trend_df = sql_sales_trend(spark, messy_dir, lake)
    assert collect_sorted_rows(
        trend_df.select(*revenue_columns)
    ) == collect_sorted_rows(refreshed_df.select(*revenue_columns))
    assert_matches_reference_sql(
        sql_sales_subtotals(spark, messy_dir, lake), sql_sales_subtotals, messy_dir
    )
    assert get_commit_history(lake) == commits_before
    assert audit_reconcile(spark, messy_dir, lake).filter("NOT balanced").isEmpty()

    for job in (silver_orders, gold_sales_daily, gold_incremental_refresh):
        assert_matches_reference_sql(job(spark, messy_dir, lake), job, messy_dir)
    restored_df = medallion_incremental_run(spark, messy_dir, lake)
    assert_matches_reference_sql(restored_df, medallion_history_then_files, messy_dir)


def test_new_file_updates_gold_and_appears_in_row_lineage(lake, tmp_path):
    initial_files = {
        "customers-1.csv": "h\nc\n",
        "orders-1.csv": "h\na,c,,2024-07-01 10:00:00\nb,c,,2024-07-01 11:00:00\n",
        "order_items-1.csv": "h\na,1,,,,1\nb,1,,,,2\n",
    }
    full_load(lake, write_files(tmp_path, initial_files))
    landing_dir = write_files(tmp_path, {"resent.csv": "h\nb,c,,2024-08-02 11:00:00\n"})
    july, august = date(2024, 7, 1), date(2024, 8, 2)
    sales_df = load_new_files(lake, landing_dir, {"orders": "resent*"})
    assert collect_sorted_rows(sales_df) == [(july, 1, 1, 1), (august, 1, 1, 2)]
    orders_table = lake.stored_table(SILVER, "orders")
    assert orders_table.read_batch(orders_table.last_batch()).count() == 1
    assert [
        collect_sorted_rows(trace_to_files(lake, day)) for day in (july, august)
    ] == [
        [(july, "a", 1, 1, "order_items-1.csv", "orders-1.csv", "customers-1.csv")],
        [(august, "b", 1, 2, "order_items-1.csv", "resent.csv", "customers-1.csv")],
    ]


def measure_bytes_read(spark: SparkSession, action: Callable[[], object]) -> int:
    fs_stats = getattr(spark._jvm, "org.apache.hadoop.fs.FileSystem").getAllStatistics()
    bytes_before = sum(stats.getBytesRead() for stats in fs_stats)
    action()
    return sum(stats.getBytesRead() for stats in fs_stats) - bytes_before


def test_incremental_load_bytes_read_grow_sublinearly_with_history(
    spark, lake, tmp_path, monkeypatch
):
    monkeypatch.setattr("orderlake.storage.tables.LARGE_TABLE_BYTES", 0)
    # Hadoop does not count the bytes of vectored reads.
    spark.conf.set("parquet.hadoop.vectored.io.enabled", "false")

    def make_batch_files(
        batch_no: int, months: range, orders_per_month: int
    ) -> dict[str, str]:
        def make_id(*parts: object) -> str:
            return md5(str(parts).encode()).hexdigest()

        orders = {
            make_id(m, n): f"{2024 - m // 12}-{12 - m % 12:02}"
            for m in months
            for n in range(orders_per_month)
        }
        lines = {
            "customers": ["c"],
            "orders": [
                f"{key},c,,{month}-05 10:00:00" for key, month in orders.items()
            ],
            "order_items": [
                f"{k},{n},{make_id(k, n)},{make_id(n, k)},,1"
                for k in orders
                for n in (1, 2)
            ],
        }
        return {
            f"{source}-{batch_no}.csv": "\n".join(["h", *rows])
            for source, rows in lines.items()
        }

    def measure_incremental_bytes(n_months: int) -> int:
        isolated_lake = Lakehouse(spark, lake.root, prefix=f"{lake.prefix}_{n_months}")
        full_load(
            isolated_lake,
            write_files(
                tmp_path / isolated_lake.prefix,
                make_batch_files(1, range(n_months), 1500),
            ),
        )
        landing_dir = write_files(
            tmp_path / isolated_lake.prefix, make_batch_files(2, range(1), 20)
        )
        return measure_bytes_read(
            spark, lambda: load_new_files(isolated_lake, landing_dir)
        )

    try:
        assert (
            100_000 < measure_incremental_bytes(20) < 3 * measure_incremental_bytes(2)
        )
    finally:
        spark.conf.unset("parquet.hadoop.vectored.io.enabled")


def test_interrupted_full_load_produces_same_tables_on_rerun(spark, messy_dir, lake):
    with stopped_at("order_items_quarantine"):
        medallion_full_load(spark, messy_dir, lake)
    data_tables = [
        table for table in lake.stored_tables() if "finished_batches" not in table.name
    ]
    row_counts = {table.name: table.read().count() for table in data_tables}
    assert_matches_reference_sql(
        medallion_full_load(spark, messy_dir, lake), medallion_full_load, messy_dir
    )
    assert {name: spark.table(name).count() for name in row_counts} == row_counts
    rejected_df = lake.read_validated("order_items").rejected
    assert ["no_valid_order"] in [row.failed_rules for row in rejected_df.collect()]


def test_build_all_tables_logs_failure_and_resumes_from_failed_table(
    spark, messy_dir, lake
):
    with stopped_at("sellers"):
        build_all_tables(lake, messy_dir, "monday")
    assert not lake.table(GOLD, "sales_daily").commits

    run_log = build_all_tables(lake, messy_dir, "monday").collect()
    completed = [entry for entry in run_log if entry.status == "done"]
    assert [entry.table_name for entry in run_log if entry.status == "failed"] == [
        "sellers"
    ]
    assert len(completed) == len(SILVER_JOBS) + len(MARTS)
    for entry in completed:
        table = lake.stored_table(entry.layer, entry.table_name)
        assert len(table.commits) == 1
        assert entry.row_count == spark.table(table.name).count() > 0

    distinct_totals_df = run_sql(
        lake,
        """
        SELECT sum(item_count) FROM IDENTIFIER(:gold || '.sales_daily')
        UNION SELECT sum(item_count) FROM IDENTIFIER(:gold || '.order_fact')
        UNION SELECT sum(item_count) FROM IDENTIFIER(:gold || '.seller_scorecard')
        UNION SELECT sum(units_sold) FROM IDENTIFIER(:gold || '.product_sales')
        """,
    )
    assert distinct_totals_df.count() == 1


def test_reconciliation_detects_row_missing_from_silver(spark, messy_dir, lake):
    silver_orders(spark, messy_dir, lake)
    orders_df = lake.read(SILVER, "orders")
    dropped_row = orders_df.first()
    lake.write(
        SILVER, "orders", orders_df.filter(orders_df.record_no != dropped_row.record_no)
    )
    audit_df = audit_reconcile(spark, messy_dir, lake)
    assert collect_sorted_rows(audit_df.filter("NOT balanced").select("batch_no")) == [
        (dropped_row.batch_no,)
    ]


@pytest.mark.parametrize(("value", "matches"), [("it's", 1), ("x' OR '1' = '1", 0)])
def test_query_parameters_prevent_sql_injection(spark, lake, value, matches):
    lake.write(GOLD, "notes", create_df(spark, "note string", [("it's",), ("other",)]))
    statement = f"SELECT * FROM {lake.schema_name(GOLD)}.notes WHERE note = :note"
    assert run_sql(lake, statement, {"note": value}).count() == matches


def test_column_lineage_covers_all_marts_and_is_read_without_rebuilding(
    spark, messy_dir, lake
):
    build_all_tables(lake, messy_dir)
    commits_before = get_commit_history(lake)
    lineage_df = spark.createDataFrame(
        lineage_column_graph(spark, messy_dir, lake).toArrow()
    )
    assert get_commit_history(lake) == commits_before
    sources, targets = map(
        set,
        zip(*collect_sorted_rows(lineage_df.select("source_table", "target_table"))),
    )
    assert {f"gold.{mart.__name__}" for mart in MARTS} <= targets
    assert {source.partition(".")[0] for source in sources} == {"bronze", "silver"}

    price_downstream_df = get_downstream_columns(
        lineage_df, "silver.order_items", "price"
    )
    sales_lineage_df = price_downstream_df.filter(
        "target_table IN ('gold.sales_daily', 'gold.customer_spend')"
    )
    assert collect_sorted_rows(
        sales_lineage_df.select("target_table", "target_column", "role", "hops")
    ) == [
        ("gold.customer_spend", "avg_order_value", "values", 1),
        ("gold.customer_spend", "total_spend", "values", 1),
        ("gold.sales_daily", "gross_revenue", "values", 1),
    ]
    rank_upstream_df = get_upstream_columns(
        lineage_df, "gold.product_sales", "revenue_rank"
    )
    assert ("bronze.raw_order_items", "price", 2) in collect_sorted_rows(
        rank_upstream_df.select(*SOURCE_COLUMNS, "hops")
    )
    state_sources = collect_sorted_rows(
        get_upstream_columns(lineage_df, "gold.delivery_performance", "state").select(
            *SOURCE_COLUMNS
        )
    )
    assert ("bronze.raw_customers", "customer_state") in state_sources
    assert ("bronze.raw_customers", "customer_city") not in state_sources


def test_transitive_closure_terminates_on_cyclic_lineage(spark):
    schema = ", ".join(
        f"{name} string" for name in (*SOURCE_COLUMNS, *TARGET_COLUMNS, "role")
    )
    edges_df = create_df(
        spark, schema, [("a", "x", "b", "y", "values"), ("b", "y", "a", "x", "rows")]
    )
    closure_df = compute_transitive_closure(edges_df).select(
        "source_table", "target_table", "hops"
    )
    assert collect_sorted_rows(closure_df) == [
        ("a", "a", 2),
        ("a", "b", 1),
        ("b", "a", 1),
        ("b", "b", 2),
    ]
