"""Detect benchmark items in documents, so that a model is not evaluated on its training data.

Each document is scanned with sliding windows of about each item's size. A document and an item are
a candidate pair if any of their windows have SimHashes within a Hamming radius. Candidates are then
verified by the exact weighted similarity of their shingles. Matching does not shuffle documents:
the benchmark is sent to the executors in blocks.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, collect_set, lit, sort_array

from orderlake.llm.arrays import (
    lengths_to_offsets,
    lookup_indices,
    map_texts,
    explode_indices,
    apply_text_predicate,
)
from orderlake.llm.corpus import filled, deduplicate_by_id, select_texts
from orderlake.llm.simhash import HammingIndex, window_fingerprints
from orderlake.llm.words import Words
from orderlake.llm.workspace import Workspace
from orderlake.operators.joins import union_by_name

# Long words tend to be rare, so shingles are weighted by byte length, clipped to [1, MAX_WEIGHT].
BYTES_PER_WEIGHT, MAX_WEIGHT = 8, 4

# Small enough for a slice's prefix sums and candidates to fit in the CPU cache.
_SLICE_BYTES = 2**17

_LEAK_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "similarity": pa.float64(),
        "start": pa.int64(),
    }
)


@dataclass(frozen=True)
class MatchConfig:
    """Leak detection thresholds and the size of the benchmark block each task holds in memory.

    A verbatim copy is always a candidate, since one of its windows has Hamming distance 0. An
    edited copy is a candidate if any window's 64-bit SimHash differs by at most `radius` bits.
    """

    threshold: float = 0.8
    width: int = 5
    radius: int = 11
    block_chars: int = 2**19


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per `benchmark` item (`item_id`, `text`) and document that contains it.

    Matching ignores case, whitespace and ASCII punctuation. An item shorter than a shingle must
    match in full, and texts that are null or have no words never match. Duplicate items count
    once, and items with a null id still match. Documents with a null id are dropped, and the rest
    are deduplicated by id.

    Returns `doc_id`, `item_id`, and the `similarity` and word offset (`start`) of the best window.
    """
    return union_by_name(
        _materialize_leaks(
            select_texts(docs), _iter_benchmark_blocks(benchmark, config)
        )
    )


def build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each `doc_id` with a `contaminated` flag, matched `item_ids` and max `similarity`."""
    leaks = find_leaks(docs, benchmark, config)
    leaks_by_doc = leaks.groupBy("doc_id").agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.max("similarity").alias("similarity"),
    )
    doc_ids = docs.select(col("doc_id").cast("long")).dropna().distinct()
    return doc_ids.join(leaks_by_doc, "doc_id", "left").select(
        "doc_id",
        col("similarity").isNotNull().alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("similarity", lit(0.0)).alias("similarity"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop documents that contain a benchmark item, preserving all columns.

    The first benchmark block is applied as a filter, and any others as an anti join on `doc_id`.
    """
    docs = deduplicate_by_id(docs)
    blocks = _iter_benchmark_blocks(benchmark, config)
    clean_docs = docs.filter(apply_text_predicate(next(blocks).is_clean, _SLICE_BYTES))
    leaks = _materialize_leaks(
        docs.select(col("doc_id").cast("long"), filled("text")), blocks
    )
    return (
        clean_docs.join(union_by_name(leaks).select("doc_id"), "doc_id", "left_anti")
        if leaks
        else clean_docs
    )


def _materialize_leaks(texts: DataFrame, blocks: Iterable["_Block"]) -> list[DataFrame]:
    workspace = Workspace("leaks")
    schema = "doc_id long, item_id long, similarity double, start long"
    return [
        workspace.keep(map_texts(texts, block.leaks, schema, _SLICE_BYTES))
        for block in blocks
    ]


def _iter_benchmark_blocks(
    benchmark: DataFrame, config: MatchConfig
) -> Iterator["_Block"]:
    """Yield one or more blocks, each with a single item or at most `block_chars` characters."""
    items = benchmark.select(col("item_id").cast("long"), filled("text")).distinct()
    block, size = [], 0
    for item in items.toLocalIterator(prefetchPartitions=True):
        if block and size + len(item.text) > config.block_chars:
            yield _Block(block, config)
            block, size = [], 0
        block.append(item)
        size += len(item.text) + 1
    yield _Block(block, config)


@dataclass(frozen=True)
class _Weighted:
    """Weighted shingles for a batch of texts, in document order."""

    hashes: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, words: Words, width: int) -> "_Weighted":
        shingles = words.shingles(width)
        byte_offsets = lengths_to_offsets(words.ends - words.starts)
        first_word = words.bounds[shingles.rows] + shingles.starts
        weights = (
            byte_offsets[first_word + width] - byte_offsets[first_word]
        ) // BYTES_PER_WEIGHT
        return cls(
            shingles.hashes,
            weights.clip(1, MAX_WEIGHT),
            lengths_to_offsets(shingles.counts),
        )

    def text(self, row: int) -> tuple[np.ndarray, np.ndarray]:
        span = slice(self.bounds[row], self.bounds[row + 1])
        return self.hashes[span], self.weights[span]

    def windows(self, rows: np.ndarray, size: int, stride: int) -> np.ndarray:
        """Return each window's row, start and end. A text shorter than `size` is one window."""
        row_starts = self.bounds[rows]
        row_ends = self.bounds[rows + 1]
        parents, steps = explode_indices(
            np.maximum(
                (row_ends - row_starts - size) // stride + 1, row_ends > row_starts
            )
        )
        starts = row_starts[parents] + steps * stride
        return np.stack(
            [rows[parents], starts, np.minimum(starts + size, row_ends[parents])]
        )

    def fingerprints(self, windows: np.ndarray) -> np.ndarray:
        return window_fingerprints(self.hashes, self.weights, windows[1], windows[2])


class _Block:
    """A block of benchmark items. Only raw items are serialized; each task builds its indexes."""

    def __init__(self, items: list[Row], config: MatchConfig):
        self._ids = [item.item_id for item in items]
        self._texts = [item.text for item in items]
        self._matching = config

    @cached_property
    def _indexes(self) -> dict[int, tuple[_Weighted, dict]]:
        """Map each shingle width to (item shingles, {window size: (Hamming index, item rows)})."""
        words = Words.folded(pa.array(self._texts, pa.string()))
        rows_by_width = defaultdict(lambda: defaultdict(list))
        for row in np.flatnonzero(words.counts):
            n_words = int(words.bounds[row + 1] - words.bounds[row])
            width = min(n_words, self._matching.width)
            rows_by_width[width][_window_size(n_words - width + 1)].append(row)
        indexes = {}
        for width, rows_by_size in rows_by_width.items():
            items, indexes_by_size = indexes[width] = _Weighted.of(words, width), {}
            for size, rows in rows_by_size.items():
                windows = items.windows(np.array(rows), size, stride=1)
                index = HammingIndex(items.fingerprints(windows), self._matching.radius)
                indexes_by_size[size] = index, windows[0]
        return indexes

    def leaks(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        doc_ids = batch["doc_id"].to_pylist()
        matches = [
            (doc_ids[row], *match) for row, *match in self._matches(batch["text"])
        ]
        return pa.RecordBatch.from_struct_array(
            pa.array(matches, pa.struct(_LEAK_SCHEMA))
        )

    def is_clean(self, texts: pa.Array) -> np.ndarray:
        return ~np.isin(
            np.arange(len(texts)), [row for row, *_ in self._matches(texts)]
        )

    def _matches(self, texts: pa.Array) -> Iterator[tuple]:
        words = Words.folded(texts)
        for width, (items, indexes_by_size) in self._indexes.items():
            docs = _Weighted.of(words, width)
            for doc_row, item_row in _find_candidate_pairs(docs, indexes_by_size):
                if best := _find_best_window(
                    docs.text(doc_row), items.text(item_row), self._matching.threshold
                ):
                    yield doc_row, self._ids[item_row], *best


def _stride(size: int) -> int:
    return max(size // 4, 1)


def _window_size(n_shingles: int) -> int:
    """Round an item's size down to a window size from a geometric series that grows by 25%.

    This lets items of similar size share one pass. An item has at least `size + stride - 1`
    shingles, so a copy at any offset fully contains at least one document window.
    """
    size = 1
    while (next_size := size + _stride(size)) + _stride(next_size) - 1 <= n_shingles:
        size = next_size
    return size


def _find_candidate_pairs(
    docs: _Weighted, indexes_by_size: dict
) -> set[tuple[int, int]]:
    """Return the (document row, item row) pairs that have windows within the Hamming radius."""
    rows = np.arange(len(docs.bounds) - 1)
    window_groups = [
        docs.windows(rows, size, _stride(size)) for size in indexes_by_size
    ]
    split_points = np.cumsum(
        [windows.shape[1] for windows in window_groups[:-1]], dtype=int
    )
    fingerprints = np.split(docs.fingerprints(np.hstack(window_groups)), split_points)
    pairs = set()
    for (index, item_rows), windows, queries in zip(
        indexes_by_size.values(), window_groups, fingerprints, strict=True
    ):
        window_ids, entry_ids = index.search(queries)
        pairs.update(
            zip(
                windows[0][window_ids].tolist(),
                item_rows[entry_ids].tolist(),
                strict=True,
            )
        )
    return pairs


def _find_best_window(
    doc: tuple, item: tuple, threshold: float
) -> tuple[float, int] | None:
    """Return the weighted Jaccard similarity and start of the best item-sized window.

    Returns None if no window reaches `threshold`.
    """
    (doc_hashes, doc_weights), (item_hashes, item_weights) = doc, item
    keys, item_indices = np.unique(item_hashes, return_inverse=True)
    item_vector = np.bincount(item_indices, item_weights, len(keys) + 1)
    doc_indices = lookup_indices(keys, doc_hashes)
    size = min(len(item_hashes), len(doc_hashes))
    prefix_sums = lengths_to_offsets(doc_weights * (doc_indices < len(keys)))
    upper_bounds = np.minimum(
        (prefix_sums[size:] - prefix_sums[:-size]) / item_vector.sum(), 1
    )
    best = None
    for start in np.flatnonzero(upper_bounds >= threshold).tolist():
        if best is None or upper_bounds[start] > best[0]:
            span = slice(start, start + size)
            window_vector = np.bincount(
                doc_indices[span], doc_weights[span], len(item_vector)
            )
            similarity = float(
                np.minimum(window_vector, item_vector).sum()
                / np.maximum(window_vector, item_vector).sum()
            )
            if similarity >= threshold and (best is None or similarity > best[0]):
                best = similarity, start
    return best
