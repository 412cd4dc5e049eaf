"""Sales marts with a configurable grain and shared measure definitions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from orderlake.functions.dates import utc_date, utc_month
from orderlake.functions.measures import sum_money
from orderlake.silver.current import CurrentRecords
from orderlake.silver.enrich import enrich_items
from orderlake.silver.orders import PURCHASED_AT
from orderlake.storage.lakehouse import GOLD, Lakehouse


def sales_measures() -> dict[str, Column]:
    """Return the available mart measures, keyed by name."""
    return {
        "order_count": count_distinct("order_id"),
        "customer_count": count_distinct("customer_id"),
        "item_count": count("*"),
        "gross_revenue": sum_money("price"),
        "freight_total": sum_money("freight_value"),
    }


def build_sales_mart(
    enriched_items: DataFrame, grain: Sequence[str], measures: Sequence[str] = ()
) -> DataFrame:
    """Aggregate `measures` (all by default) by any item columns, `sales_date` or `sales_month`.

    Each item counts toward exactly one row; missing grain values are grouped under null.
    """
    available = sales_measures()
    if unknown := sorted(set(measures) - set(available)):
        raise ValueError(
            f"Unknown measures {unknown}; choose from {', '.join(available)}"
        )
    items_with_dates = enriched_items.withColumns(
        {"sales_date": utc_date(PURCHASED_AT), "sales_month": utc_month(PURCHASED_AT)}
    )
    return items_with_dates.groupBy(*grain).agg(
        *[available[name].alias(name) for name in measures or available]
    )


def gold_domain_mart(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    grain: Sequence[str] = ("sales_month", "category"),
    measures: Sequence[str] = (),
) -> DataFrame:
    """Build a sales mart at the given grain and write it as `sales_by_GRAIN`.

    Only the tables that the grain requires are read.
    """
    current = CurrentRecords(spark, data_dir)
    products = (
        current.products
        if "category_english" in grain
        else current.untranslated_products
    )
    items = enrich_items(
        current.items,
        current.orders,
        current.customers,
        current.sellers,
        products,
        grain,
    )
    table_name = f"sales_by_{'_and_'.join(grain)}"
    return (lake or Lakehouse.scratch(spark)).write(
        GOLD, table_name, build_sales_mart(items, grain, measures)
    )
