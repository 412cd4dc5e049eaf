"""Current-state views: the latest raw record per key, standardized but not validated."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators.deduplicate import latest
from orderlake.silver.customers import standardize_customers
from orderlake.silver.items import standardize_items
from orderlake.silver.orders import standardize_orders
from orderlake.silver.payments import standardize_payments
from orderlake.silver.products import standardize_products
from orderlake.silver.sellers import standardize_sellers
from orderlake.silver.web_events import deduplicate_events
from orderlake.sources.raw import read_raw
from orderlake.sources.schemas import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
    TRANSLATIONS,
    WEB_EVENTS,
    Source,
)


class CurrentRecords:
    """Lazy DataFrames with one row per key and the same column names as the silver tables.

    A mart built from these includes every order, even invalid ones, whereas a mart built from the
    stored silver tables excludes quarantined records. With column pruning, Spark reads only the
    columns that the mart uses.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir

    def raw(self, source: Source) -> DataFrame:
        return read_raw(self._spark, self._data_dir, source)

    def latest(self, source: Source) -> DataFrame:
        return latest(self.raw(source), source.keys)

    @cached_property
    def orders(self) -> DataFrame:
        return standardize_orders(self.latest(ORDERS))

    @cached_property
    def customers(self) -> DataFrame:
        return standardize_customers(self.latest(CUSTOMERS))

    @cached_property
    def items(self) -> DataFrame:
        return standardize_items(self.latest(ITEMS))

    @cached_property
    def payments(self) -> DataFrame:
        return standardize_payments(self.latest(PAYMENTS))

    @cached_property
    def reviews(self) -> DataFrame:
        return self.latest(REVIEWS)

    @cached_property
    def products(self) -> DataFrame:
        return standardize_products(self.raw(PRODUCTS), self.raw(TRANSLATIONS))

    @cached_property
    def untranslated_products(self) -> DataFrame:
        return standardize_products(self.raw(PRODUCTS), self.raw(TRANSLATIONS).limit(0))

    @cached_property
    def sellers(self) -> DataFrame:
        return standardize_sellers(self.raw(SELLERS))

    @cached_property
    def web_events(self) -> DataFrame:
        return deduplicate_events(self.raw(WEB_EVENTS))

    def named(self, *table_names: str) -> dict[str, DataFrame]:
        """Return the requested DataFrames keyed by silver table name, for use in SQL queries."""
        loaders = {
            "latest_orders": lambda: self.orders,
            "latest_order_items": lambda: self.items,
            "latest_order_reviews": lambda: self.reviews,
            "latest_customers": lambda: self.customers,
            "products": lambda: self.products,
        }
        return {name: loaders[name]() for name in table_names}
