"""Skew-aware window functions that distribute hot keys across many tasks.

A standard window sends all rows of a key to one task. Here, hot keys are range-partitioned into
slices at quantiles of the ordering column. Each slice is windowed independently, and a one-row
summary per slice propagates totals and adjacent values across slice boundaries. Other keys are
not sliced or summarized.

    sequences = Sequences.measure(changes, ["customer_id"], "change_seq")
    sequences.scan(changes, previous_op=previous(F.col("op")), step=running_total(F.lit(1)))
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc,
    coalesce,
    col,
    desc,
    expr,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from orderlake.functions.conditions import all_not_null
from orderlake.functions.measures import null_to_zero
from orderlake.session import get_shuffle_partitions

# A key is hot if its row count exceeds the total row count divided by the number of slices.
SLICES_PER_TASK = 4
MAX_SLICES = 16_384
SAMPLE_ROWS_PER_SLICE = 100

_SLICE = "_slice"
_START = Window.unboundedPreceding
_END = Window.unboundedFollowing


@dataclass(frozen=True)
class WindowScan:
    """A window calculation that can be computed per slice and then merged.

    For each row, `combine` merges the `within_slice` value with the result of applying
    `from_other_slices` to the per-slice `summary` aggregates. If `backward` is set, both windows
    use descending order.
    """

    within_slice: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    from_other_slices: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]
    backward: bool = False

    def window(self, keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
        return Window.partitionBy(*keys).orderBy(
            *map(desc if self.backward else asc, order_by)
        )


def running_total(value: Column) -> WindowScan:
    """Build a cumulative sum of `value` per key, including the current row. Nulls count as 0."""
    return WindowScan(
        within_slice=lambda window: null_to_zero(
            F.sum(value).over(window.rowsBetween(_START, 0))
        ),
        summary=lambda sort_key: F.sum(value),
        from_other_slices=lambda sums, window: F.sum(sums).over(
            window.rowsBetween(_START, -1)
        ),
        combine=lambda local_sum, prior_sum: local_sum + null_to_zero(prior_sum),
    )


def key_total(value: Column) -> WindowScan:
    """Build a sum of `value` over all rows of each key."""
    return WindowScan(
        within_slice=lambda window: F.sum(value).over(window.rowsBetween(_START, _END)),
        summary=lambda sort_key: F.sum(value),
        from_other_slices=lambda sums, window: F.sum(sums).over(
            window.rowsBetween(_START, _END)
        ),
        combine=lambda local_sum, total_sum: coalesce(total_sum, local_sum),
    )


def previous(value: Column) -> WindowScan:
    """Build a scan for the last non-null `value` in the key's preceding rows."""

    def last_preceding(column: Column, window: WindowSpec) -> Column:
        return last(column, ignorenulls=True).over(window.rowsBetween(_START, -1))

    return WindowScan(
        within_slice=lambda window: last_preceding(value, window),
        summary=lambda sort_key: max_by(value, when(value.isNotNull(), sort_key)),
        from_other_slices=last_preceding,
        combine=coalesce,
    )


def next_value(value: Column) -> WindowScan:
    """Build a `lead` of `value`, which must be non-null. The key's last row gets null."""
    return WindowScan(
        within_slice=lambda window: lead(value).over(window),
        summary=lambda sort_key: min_by(value, sort_key),
        from_other_slices=lambda first_values, window: lead(first_values).over(window),
        combine=coalesce,
    )


def min_following(value: Column) -> WindowScan:
    """Build a scan for the minimum `value` in the key's following rows. The last row gets null."""

    def min_after(column: Column, desc_window: WindowSpec) -> Column:
        return F.min(column).over(desc_window.rowsBetween(_START, -1))

    return WindowScan(
        within_slice=lambda window: min_after(value, window),
        summary=lambda sort_key: F.min(value),
        from_other_slices=min_after,
        combine=least,
        backward=True,
    )


@dataclass(frozen=True)
class Sequences:
    """Partition keys, ordering and slice boundaries for skew-aware windows.

    `order_by` must be unique within a key, and its first column must be a non-null number or
    timestamp. `hot_keys` (key hashes) and `cuts` (slice boundaries) affect only how the work is
    distributed, never the result.
    """

    keys: Sequence[str]
    order_by: Sequence[str]
    hot_keys: Sequence[int] = ()
    cuts: Sequence[float] = ()

    @classmethod
    def measure(cls, df: DataFrame, keys: Sequence[str], *order_by: str) -> "Sequences":
        """Estimate hot keys and slice boundaries from a sample sized only by cluster parallelism.

        `df` can be any DataFrame with the same distribution of keys and ordering values as the one
        to be scanned. It is read twice, so prefer a persisted table, such as the upstream source
        of the scanned DataFrame.
        """
        num_slices = min(
            SLICES_PER_TASK * get_shuffle_partitions(df.sparkSession), MAX_SLICES
        )
        fraction = min(SAMPLE_ROWS_PER_SLICE * num_slices / max(df.count(), 1), 1.0)
        projected_df = df.select(key_hash(keys), col(order_by[0]).cast("double"))
        sample = projected_df.sample(fraction, seed=0).toArrow()
        hashes, order_values = (column.to_numpy() for column in sample.columns)
        unique_hashes, counts = np.unique(hashes, return_counts=True)
        hot_keys = unique_hashes[counts > len(hashes) / num_slices]
        finite_values = np.sort(order_values[np.isfinite(order_values)])
        boundaries = np.unique(finite_values[:: len(finite_values) // num_slices + 1])
        return cls(keys, order_by, hot_keys.tolist(), boundaries.tolist())

    def scan(self, df: DataFrame, **scans: WindowScan) -> DataFrame:
        """Add one column to `df` for each named window scan."""
        needs_slicing = self.hot_keys and self.cuts
        partition_keys = [*self.keys, _SLICE] if needs_slicing else self.keys
        local_cols = {
            name: scan.within_slice(scan.window(partition_keys, self.order_by))
            for name, scan in scans.items()
        }
        if not needs_slicing:
            return df.withColumns(local_cols)

        sliced_df = df.withColumn(_SLICE, self._slice_number())
        result_cols = [
            scan.combine(local_cols[name], col(f"_carry_{name}")).alias(name)
            for name, scan in scans.items()
        ]
        # The join and the window share partition keys, so the rows are shuffled only once.
        joined_df = sliced_df.join(
            self._carried(sliced_df, scans), partition_keys, "left"
        )
        return joined_df.select(*df.columns, *result_cols)

    def _carried(self, sliced_df: DataFrame, scans: dict[str, WindowScan]) -> DataFrame:
        """Return one row per hot-key slice, with the carry-over from the key's other slices."""
        sort_key = struct(*self.order_by)
        summaries = (
            sliced_df.filter(self._is_hot())
            .groupBy(*self.keys, _SLICE)
            .agg(*[scan.summary(sort_key).alias(name) for name, scan in scans.items()])
        )
        carry_cols = {
            f"_carry_{name}": scan.from_other_slices(
                col(name), scan.window(self.keys, [_SLICE])
            )
            for name, scan in scans.items()
        }
        return summaries.withColumns(carry_cols).drop(*scans)

    def _is_hot(self) -> Column:
        return all_not_null(self.keys) & key_hash(self.keys).isin(*self.hot_keys)

    def _slice_number(self) -> Column:
        """Count boundaries at or below the row's order value by binary search; 0 if not hot."""
        boundaries = _double_array(self.cuts)
        order_value = col(self.order_by[0]).cast("double")
        strides = lit(
            [1 << bit for bit in reversed(range(len(self.cuts).bit_length()))]
        )

        def search_step(index: Column, stride: Column) -> Column:
            next_index = index + stride
            return when(
                try_element_at(boundaries, next_index) <= order_value, next_index
            ).otherwise(index)

        return when(self._is_hot(), aggregate(strides, lit(0), search_step)).otherwise(
            0
        )


def key_hash(keys: Sequence[str]) -> Column:
    """Return the hash used to identify hot keys. With no key columns, the hash is constant."""
    return xxhash64(lit(0), *keys)


def _double_array(numbers: Sequence[float]) -> Column:
    """Build an array literal of doubles in a single Spark call, regardless of length."""
    return expr(f"array({', '.join(f'{float(number)!r}D' for number in numbers)})")
