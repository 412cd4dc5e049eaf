"""Ad hoc SQL on the lakehouse tables, and the predefined reports in `reports/`.

Reports read existing tables without refreshing them and build only those that are missing.
"""

from collections.abc import Mapping
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from orderlake.gold.sales import gold_sales_daily, open_sales_daily
from orderlake.silver.current import CurrentRecords
from orderlake.storage.lakehouse import LAYER_COMMENTS, SILVER, Lakehouse


def run_sql(
    lake: Lakehouse, statement: str, parameters: Mapping[str, object] | None = None
) -> DataFrame:
    """Run a SQL statement with named parameters. Values are bound, never parsed as SQL.

    Table names must be fully qualified. To keep statements portable across lakehouses, `:bronze`,
    `:silver` and `:gold` are bound to the layer schemas, e.g. `IDENTIFIER(:gold || '.sales_daily')`.
    """
    schemas = {layer: lake.schema_name(layer) for layer in LAYER_COMMENTS}
    return lake.spark.sql(statement, args={**schemas, **(parameters or {})})


def run_report(lake: Lakehouse, report_name: str, **parameters: object) -> DataFrame:
    """Run the predefined report in `reports/<report_name>.sql`."""
    statement = (
        resources.files(__package__) / "reports" / f"{report_name}.sql"
    ).read_text("utf-8")
    return run_sql(lake, statement, parameters)


def sql_sales_subtotals(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Run the SQL report of sales by month and state, with all subtotals and the grand total."""
    lake = lake or Lakehouse.scratch(spark)
    _ensure_silver_tables(
        lake, data_dir, "latest_orders", "latest_order_items", "latest_customers"
    )
    return run_report(lake, "sales_subtotals")


def sql_top_products(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None, top_n: int = 3
) -> DataFrame:
    """Run the SQL report of the `top_n` products by revenue in each quarter and category."""
    lake = lake or Lakehouse.scratch(spark)
    _ensure_silver_tables(
        lake, data_dir, "latest_orders", "latest_order_items", "products"
    )
    return run_report(lake, "top_products", top_n=top_n)


def sql_sales_trend(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Run the SQL report of daily revenue with weekly, month-to-date and prior-year comparisons."""
    lake = lake or Lakehouse.scratch(spark)
    mart = open_sales_daily(lake)
    if not mart.commits:
        gold_sales_daily(spark, data_dir, lake)
    lake.publish_missing(mart)
    return run_report(lake, "sales_trend")


def sql_analytics(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    grace_days: int = 3,
) -> DataFrame:
    """Run the SQL report of review scores by on-time delivery status."""
    lake = lake or Lakehouse.scratch(spark)
    _ensure_silver_tables(lake, data_dir, "latest_orders", "latest_order_reviews")
    return run_report(lake, "reviews_by_punctuality", grace_days=grace_days)


def _ensure_silver_tables(lake: Lakehouse, data_dir: str, *names: str) -> None:
    tables = {name: lake.stored_table(SILVER, name) for name in names}
    missing_names = [name for name, table in tables.items() if not table.commits]
    lake.write_all(SILVER, CurrentRecords(lake.spark, data_dir).named(*missing_names))
    lake.publish_missing(*tables.values())
