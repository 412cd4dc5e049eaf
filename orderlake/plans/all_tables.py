"""Building every silver table, and then every gold mart from them, in one resumable run.

The marts of this run read the stored silver tables, so they leave out quarantined rows. Each step
logs which columns it read for which, and the last one stores the whole graph.
"""

from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline
from pyspark.sql.types import ArrayType

from orderlake.concurrency import run_concurrently
from orderlake.gold.customers import customer_spend
from orderlake.gold.delivery import delivery_performance, freight_by_distance
from orderlake.gold.orders import order_backlog, order_fact
from orderlake.gold.payments import payment_mix
from orderlake.gold.products import product_sales, return_rate
from orderlake.gold.sales import SALES_KEYS, sales_daily
from orderlake.gold.sellers import seller_scorecard
from orderlake.gold.web import web_events_daily
from orderlake.silver.current import CurrentRecords
from orderlake.silver.customers import silver_customers
from orderlake.silver.items import silver_order_items
from orderlake.silver.orders import silver_orders
from orderlake.silver.payments import silver_order_payments
from orderlake.silver.places import silver_geolocation
from orderlake.silver.products import silver_category_translation, silver_products
from orderlake.silver.returns import silver_returns
from orderlake.silver.reviews import silver_order_reviews
from orderlake.silver.sellers import silver_sellers
from orderlake.silver.web_events import silver_web_events
from orderlake.sources.literal import literal_frame
from orderlake.sources.schemas import BIGINT, TEXT, TIME, columns
from orderlake.storage.lakehouse import GOLD, SILVER, Lakehouse
from orderlake.storage.lineage import (
    EDGE_SCHEMA,
    LineageTrackingLakehouse,
    compute_transitive_closure,
)

# Each silver table, with the job that writes it from the raw tables.
SILVER_JOBS = {
    "geolocation": silver_geolocation,
    "web_events": silver_web_events,
    "returns": silver_returns,
    "orders": silver_orders,
    "order_items": silver_order_items,
    "order_payments": silver_order_payments,
    "order_reviews": silver_order_reviews,
    "customers": silver_customers,
    "products": silver_products,
    "sellers": silver_sellers,
    "product_category_translation": silver_category_translation,
}

# Each mart, which is stored under its function's name, with the silver tables that it takes.
MARTS = {
    sales_daily: ("orders", "order_items"),
    order_fact: ("orders", "order_items", "order_payments", "order_reviews"),
    order_backlog: ("orders",),
    customer_spend: ("orders", "order_items", "customers"),
    product_sales: ("products", "order_items", "orders"),
    return_rate: ("order_items", "returns", "products"),
    payment_mix: ("order_payments", "orders"),
    seller_scorecard: ("sellers", "order_items", "orders", "order_reviews"),
    delivery_performance: ("orders", "customers"),
    freight_by_distance: (
        "order_items",
        "orders",
        "customers",
        "sellers",
        "geolocation",
    ),
    web_events_daily: ("web_events",),
}

# The unvalidated copies that SQL reports make. A run renews those that the lakehouse has.
REPORT_TABLES = (
    "latest_orders",
    "latest_order_items",
    "latest_order_reviews",
    "latest_customers",
)

LINEAGE_TABLE = "column_lineage"

LOG_SCHEMA = columns(
    run_id=TEXT,
    layer=TEXT,
    table_name=TEXT,
    status=TEXT,
    row_count=BIGINT,
    started_at=TIME,
    ended_at=TIME,
    error=TEXT,
    edges=ArrayType(EDGE_SCHEMA),
)


class RunLog:
    """The stored log of one run's steps, from which a rerun knows what is left to do."""

    def __init__(self, lake: Lakehouse, run_id: str):
        self.lake = lake
        self.run_id = run_id
        self.table = lake.table(GOLD, "run_log", LOG_SCHEMA)
        self._writing = Lock()

    def run_step(
        self, layer: str, name: str, build: Callable[[Lakehouse], object]
    ) -> None:
        """Build a table unless this run already has, and log how that went."""
        step = f"{self.run_id}.{layer}.{name}"
        if self.table.has(step):
            return
        entry = {"layer": layer, "table_name": name, "started_at": datetime.now(UTC)}
        recorder = LineageTrackingLakehouse(self.lake)
        try:
            with recorder.seeing_through_scratch():
                build(recorder)
            row_count = self.lake.read(layer, name).count()
        except Exception as error:
            self._log(
                f"{step}.{uuid4().hex}", **entry, status="failed", error=str(error)
            )
            raise
        self._log(
            step, **entry, status="done", row_count=row_count, edges=recorder.edges
        )

    def entries(self) -> DataFrame:
        return self.table.publish().filter(col("run_id") == self.run_id)

    def _log(self, batch: str, **entry: object) -> None:
        entry.update(run_id=self.run_id, ended_at=datetime.now(UTC))
        row = literal_frame(
            self.lake.spark, [list(map(entry.get, LOG_SCHEMA.names))], LOG_SCHEMA
        )
        with self._writing:
            self.table.append(row, batch)


def build_all_tables(
    lake: Lakehouse, data_dir: str, run_id: str = "initial"
) -> DataFrame:
    """Build the silver layer and then the gold layer, and return the run's log.

    The tables of a layer are built side by side. If one fails, the others of its layer still
    finish before the error is raised, and the same `run_id` later builds only what is missing.
    """
    spark, log = lake.spark, RunLog(lake, run_id)

    def build_mart(mart: Callable[..., DataFrame], target: Lakehouse) -> None:
        rows = mart(*[lake.read(SILVER, name) for name in MARTS[mart]])
        target.write(
            GOLD, mart.__name__, rows, SALES_KEYS if mart is sales_daily else ()
        )

    def renew(name: str, target: Lakehouse) -> None:
        target.write_all(SILVER, CurrentRecords(spark, data_dir).named(name))

    copies = [name for name in REPORT_TABLES if lake.table(SILVER, name).commits]
    silver = {name: partial(job, spark, data_dir) for name, job in SILVER_JOBS.items()}
    layers = {
        SILVER: silver | {name: partial(renew, name) for name in copies},
        GOLD: {mart.__name__: partial(build_mart, mart) for mart in MARTS},
    }
    for layer, steps in layers.items():
        run_concurrently(
            spark, [partial(log.run_step, layer, *step) for step in steps.items()]
        )
    graph = lake.table(GOLD, LINEAGE_TABLE)
    if not graph.has(run_id):
        graph.replace(
            compute_transitive_closure(log.entries().select(inline("edges"))), run_id
        )
    graph.publish()
    return log.entries()


def medallion_all_tables_run(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    run_id: str = "initial",
) -> DataFrame:
    """Rebuild the whole silver and gold layers, and return the log of the run.

    Use a new `run_id` for each rebuild. Giving the id of a failed run again builds only what it
    lacks.
    """
    log = build_all_tables(lake or Lakehouse.scratch(spark), data_dir, run_id)
    return log.select("layer", "table_name", "status", "row_count")
