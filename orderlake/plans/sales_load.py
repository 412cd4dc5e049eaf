"""The bronze, silver and gold tables of the daily sales pipeline, shared by all loads.

Historical batches and landed files are ingested into the same bronze tables. Downstream layers are
either fully rebuilt or updated incrementally, one batch range at a time, with the same result.

An incremental update rewrites only the affected orders: those with a new order or item record, and
those released from quarantine by a late-arriving customer. From existing data it reads only the
order and customer IDs, the quarantine tables, and the month partitions containing affected orders.
Each table commits a batch range once and can be read as of before that commit, so a run interrupted
between writes resumes where it stopped.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cache, partial
from itertools import pairwise
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, struct, to_json, when

from orderlake.bronze.ingest import bronze_table, ingest_history
from orderlake.bronze.metadata import INGESTED_AT, ROW_HASH
from orderlake.concurrency import run_pipelined, run_concurrently
from orderlake.functions.conditions import all_not_null
from orderlake.functions.dates import utc_date
from orderlake.gold.sales import (
    apply_sales_deltas,
    aggregate_signed_sales,
    open_sales_daily,
)
from orderlake.operators.joins import (
    lookup_join,
    semi_join,
    disable_broadcast,
    union_by_name,
)
from orderlake.operators.rules import NotNull, apply_rules, build_key_rules
from orderlake.silver.customers import standardize_customers
from orderlake.silver.items import price_rule, standardize_items
from orderlake.silver.orders import PURCHASED_AT, order_rules, standardize_orders
from orderlake.sources.landing import SOURCE_FILE
from orderlake.sources.literal import literal_frame
from orderlake.sources.records import RECORD_POSITION
from orderlake.sources.schemas import (
    CUSTOMERS,
    DATE,
    ITEMS,
    ORDERS,
    TEXT,
    TIME,
    Source,
    columns,
)
from orderlake.storage.lakehouse import GOLD, Lakehouse
from orderlake.storage.scratch import materialize
from orderlake.storage.tables import Months
from orderlake.storage.validated import UNKEYED, WAS_VALID, ValidatedTable

SALES_SOURCES = (CUSTOMERS, ORDERS, ITEMS)
LEDGER_SCHEMA = columns(batch=TEXT, finished_at=TIME)

# Deduplication order: file records override history, then the highest file name or record_no wins.
ARRIVAL_ORDER_SQL = f"struct(record_no IS NULL, record_no, {SOURCE_FILE})"

_REBUILD_PREFIX = "rebuild."
_STANDARDIZERS = (standardize_customers, standardize_orders, standardize_items)


@dataclass(frozen=True)
class BatchRange:
    """A range of bronze batches, as per-source offsets from `start` up to but excluding `end`.

    `label` is the batch ID used for writes. It encodes `end`, where the next range starts.
    """

    label: str
    start: tuple[int, ...]

    @property
    def end(self) -> tuple[int, ...]:
        return _positions(self.label)


class SalesLoad:
    """The single definition of the sales tables and the steps that load them."""

    def __init__(self, lake: Lakehouse):
        self.lake = lake
        self.bronze = [bronze_table(lake, source) for source in SALES_SOURCES]
        empty_range = BatchRange("", _positions(""))
        customer_schema, order_schema, item_schema = (
            self._arrived(source, empty_range).drop(UNKEYED, ROW_HASH).schema
            for source in SALES_SOURCES
        )
        self.customers = ValidatedTable(
            lake, "customers", CUSTOMERS.keys, customer_schema, None, ARRIVAL_ORDER_SQL
        )
        self.orders = ValidatedTable(
            lake, "orders", ORDERS.keys, order_schema, PURCHASED_AT
        )
        # Denormalize the order's sales date onto items so gold can be updated from items alone.
        item_schema.add("sales_date", DATE)
        self.items = ValidatedTable(
            lake, "order_items", ITEMS.keys, item_schema, "sales_date"
        )
        self.sales = open_sales_daily(lake)
        self.ledger = lake.table(GOLD, "finished_batches", LEDGER_SCHEMA)
        self._derived = [
            *self.customers.sides,
            *self.orders.sides,
            *self.items.sides,
            self.sales,
        ]
        # Memoize results shared by several steps of the same batch range.
        self._touched = cache(self._touched_orders)
        self._months = cache(self._touched_months)
        self._stored_items = cache(self._touched_items)

    def take_history(self, data_dir: str) -> None:
        """Ingest the raw table batches in `data_dir` that are not yet in bronze."""
        loads = [
            partial(ingest_history, self.lake, data_dir, source)
            for source in SALES_SOURCES
        ]
        self.bronze = run_concurrently(self.lake.spark, loads)

    def rebuild(self) -> DataFrame:
        """Rebuild silver and gold from all bronze batches and return the daily sales."""
        end_offsets = [len(table.batches()) for table in self.bronze]
        batch_range = BatchRange(
            _format_label(end_offsets, _REBUILD_PREFIX + uuid4().hex[:8]),
            _positions(""),
        )

        def rebuild_sales() -> None:
            orders = self.orders.candidates(
                self._arrived(ORDERS, batch_range), _order_precedence()
            )
            rules = order_rules(self._arrived(CUSTOMERS, batch_range))
            self.orders.replace(apply_rules(orders, rules), batch_range.label)
            self.items.replace(self._checked_items(batch_range), batch_range.label)
            self.sales.replace(
                aggregate_signed_sales(self.items.valid.read()), batch_range.label
            )

        # Safe to write the ledger concurrently: a rebuild counts only once all tables have its label.
        rebuild_customers = partial(
            self.customers.replace,
            self._checked_customers(batch_range),
            batch_range.label,
        )
        run_concurrently(
            self.lake.spark,
            [rebuild_sales, rebuild_customers, partial(self._log, batch_range)],
        )
        return self._published()

    def advance(self) -> DataFrame:
        """Apply new bronze batches to silver and gold and return the daily sales.

        Falls back to a full rebuild if another job overwrote a table or a rebuild was interrupted.
        """
        last_completed = self.ledger.last_batch()
        labels = ["", *self.customers.valid.batches()]
        in_progress = (
            labels[labels.index(last_completed) + 1 :]
            if last_completed in labels
            else []
        )
        known_labels = [
            last_completed,
            *[label for label in in_progress if _REBUILD_PREFIX not in label],
        ]
        for table in self._derived:
            if table.last_batch() not in known_labels or bool(table.commits) != bool(
                table.last_batch()
            ):
                return self.rebuild()
        label_pairs = pairwise([*known_labels, *self._labels_after(known_labels[-1])])
        batch_ranges = [
            BatchRange(label, _positions(previous)) for previous, label in label_pairs
        ]
        steps = [
            self._merge_customers,
            self._merge_orders,
            self._merge_items,
            self._adjust_sales,
        ]
        run_pipelined(self.lake.spark, steps, batch_ranges)
        return self._published()

    def _labels_after(self, label: str) -> Iterator[str]:
        """Yield a label per new bronze batch: historical batches in numeric order, then files."""
        offsets, batches = list(_positions(label)), [
            table.batches() for table in self.bronze
        ]
        while pending := {
            i: names[offsets[i]]
            for i, names in enumerate(batches)
            if names[offsets[i] :]
        }:
            history_batches = [
                name for name in pending.values() if name.lstrip("-").isdigit()
            ]
            next_batch = min(history_batches, key=int, default=min(pending.values()))
            offsets = [
                offset + (pending.get(i) == next_batch)
                for i, offset in enumerate(offsets)
            ]
            yield _format_label(offsets, next_batch)

    def _arrived(self, source: Source, batch_range: BatchRange) -> DataFrame:
        index = SALES_SOURCES.index(source)
        table = self.bronze[index]
        records = table.read_batch(
            *table.batches()[batch_range.start[index] : batch_range.end[index]]
        )
        origin = to_json(struct("record_no", SOURCE_FILE, RECORD_POSITION))
        fallback_key = when(~all_not_null(source.keys), origin).alias(UNKEYED)
        output_cols = [
            *source.raw_schema.names,
            SOURCE_FILE,
            INGESTED_AT,
            ROW_HASH,
            fallback_key,
        ]
        return _STANDARDIZERS[index](records.select(*output_cols))

    def _checked_customers(self, batch_range: BatchRange) -> DataFrame:
        customers = self.customers.candidates(
            self._arrived(CUSTOMERS, batch_range), _precedence()
        )
        return apply_rules(customers, build_key_rules(CUSTOMERS.keys))

    def _checked_items(
        self, batch_range: BatchRange, *existing: DataFrame
    ) -> DataFrame:
        items = self.items.candidates(
            self._arrived(ITEMS, batch_range), _precedence("price"), *existing
        )
        orders = self.orders.valid.read_batch(batch_range.label)
        sales_dates = orders.select(
            "order_id", utc_date(PURCHASED_AT).alias("sales_date")
        )
        rules = [
            *build_key_rules(ITEMS.keys),
            NotNull("no_valid_order", "sales_date"),
            price_rule(),
        ]
        return apply_rules(
            lookup_join(items, disable_broadcast(sales_dates), ORDERS.keys), rules
        )

    def _touched_orders(self, batch_range: BatchRange) -> DataFrame:
        quarantined = self.orders.quarantine.read(before=batch_range.label)
        customers = disable_broadcast(self._arrived(CUSTOMERS, batch_range))
        retry_orders = semi_join(quarantined, customers, CUSTOMERS.keys)
        affected_ids = _union_order_ids(
            self._arrived(ORDERS, batch_range),
            self._arrived(ITEMS, batch_range),
            retry_orders,
        )
        return _materialize_if_incremental(
            affected_ids.distinct(), "touched_orders", batch_range
        )

    def _touched_months(self, batch_range: BatchRange) -> Months:
        return self.orders.valid.months_with(
            self._touched(batch_range), batch_range.label
        )

    def _touched_items(self, batch_range: BatchRange) -> DataFrame:
        """Return the affected orders' valid and quarantined items as of before this batch range."""
        existing = self.items.stored(
            self._touched(batch_range), batch_range.label, self._months(batch_range)
        )
        return _materialize_if_incremental(existing, "touched_items", batch_range)

    def _merge_customers(self, batch_range: BatchRange) -> None:
        self.customers.merge(self._checked_customers(batch_range), batch_range.label)

    def _merge_orders(self, batch_range: BatchRange) -> None:
        existing = self.orders.stored(
            self._touched(batch_range), batch_range.label, self._months(batch_range)
        )
        orders = self.orders.candidates(
            self._arrived(ORDERS, batch_range), _order_precedence(), existing
        )
        orders = materialize(orders, "orders")
        bronze_customers = self.bronze[0]
        next_batch = [*bronze_customers.batches(), None][batch_range.end[0]]
        customers = bronze_customers.find(
            orders.select("customer_id"), before=next_batch
        )
        self.orders.merge(
            apply_rules(orders, order_rules(disable_broadcast(customers))),
            batch_range.label,
        )

    def _merge_items(self, batch_range: BatchRange) -> None:
        self.items.merge(
            self._checked_items(batch_range, self._stored_items(batch_range)),
            batch_range.label,
        )

    def _adjust_sales(self, batch_range: BatchRange) -> None:
        """Subtract the affected orders' old items from daily sales and add their new items."""
        old_items = self._stored_items(batch_range).filter(WAS_VALID)
        new_items = self.items.valid.read_batch(batch_range.label)
        deltas = union_by_name(
            [
                old_items.withColumn("sign", lit(-1)),
                new_items.withColumn("sign", lit(1)),
            ]
        )
        apply_sales_deltas(
            self.sales, aggregate_signed_sales(deltas, "sign"), batch_range.label
        )
        self._log(batch_range)

    def _log(self, batch_range: BatchRange) -> None:
        entry = batch_range.label.partition("-")[2], datetime.now(UTC)
        self.ledger.append(
            literal_frame(self.lake.spark, [entry], LEDGER_SCHEMA), batch_range.label
        )

    def _published(self) -> DataFrame:
        self.lake.publish(*self._derived, self.ledger)
        return self.sales.read()


def is_batch_range_label(batch: str) -> bool:
    """Return whether a batch ID matches the label format written by `SalesLoad`."""
    return batch.partition("-")[0].count(".") == len(SALES_SOURCES) - 1


def _format_label(offsets: list[int], name: str) -> str:
    return f"{'.'.join(map(str, offsets))}-{name}"


def _positions(label: str) -> tuple[int, ...]:
    if not label:
        return (0,) * len(SALES_SOURCES)
    return tuple(map(int, label.partition("-")[0].split(".")))


def _precedence(*tie_breakers: str) -> Column:
    """Build the deduplication sort key. The row hash breaks any remaining ties within a file."""
    return struct(expr(ARRIVAL_ORDER_SQL), *tie_breakers, ROW_HASH)


def _order_precedence() -> Column:
    return _precedence(PURCHASED_AT, "customer_id")


def _materialize_if_incremental(
    df: DataFrame, name: str, batch_range: BatchRange
) -> DataFrame:
    """Materialize a lookup result, except for the first range, which has no history to scan."""
    return materialize(df, name) if any(batch_range.start) else df


def _union_order_ids(*dfs: DataFrame) -> DataFrame:
    return union_by_name(df.select("order_id") for df in dfs)
