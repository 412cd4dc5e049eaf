"""Deduplicate substrings across a corpus by iteratively doubling repeated windows.

A window can repeat only if both of its halves do, so only the shortest windows are compared
exhaustively. Each later level compares just the pairs of repeated windows from the previous level.
A pair's fingerprint is derived from those of its halves (Karp, Miller and Rosenberg, 1972), so no
level rereads the text. Fingerprints are 64-bit hashes, and matching windows are assumed equal.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, lit

from orderlake.llm.arrays import to_list_array, map_texts, run_starts, splitmix64
from orderlake.llm.corpus import select_texts
from orderlake.llm.occurrences import (
    DOC,
    LATER,
    NAME,
    START,
    partition_by_document,
    partition_by_fingerprint,
    sort_by_position,
    pack_occurrences,
    repeated,
)
from orderlake.llm.parcels import PACKED_RECORDS_SCHEMA, Parcels, bucket_count
from orderlake.llm.words import Shingles, Words
from orderlake.llm.workspace import Workspace


def remove_repeats(docs: DataFrame, window: int = 20, seed: int = 5) -> DataFrame:
    """Remove every sequence of `window` words that also starts earlier in the corpus.

    Earlier means a smaller `doc_id`, or a lower position in the same document. Windows may overlap
    and are matched against the original input. Doubling starts at `seed` words and stops when no
    candidates remain or at `window`, since any longer repeat consists of repeated windows.

    Returns `doc_id`, `n_words`, `n_removed`, `cuts` (alternating start and end word positions of
    the removed spans) and `text`, with whitespace preserved except after a removed word.
    Nothing is removed from null, empty or short texts. Rows with a null id are dropped, and the
    rest are deduplicated by id.
    """
    if min(window, seed) < 1:
        raise ValueError("window and seed must be at least one word")
    texts = select_texts(docs)
    n_buckets = bucket_count(texts)
    with Workspace("substrings") as workspace:
        *_, (_, longest) = _iter_repeat_levels(
            texts, n_buckets, min(seed, window), window, workspace
        )
        merge_spans = partial(_merge_duplicate_spans, window=window)
        schema = "doc_id long, cuts array<long>"
        spans = workspace.keep(
            partition_by_document(n_buckets).per_bucket(longest, merge_spans, schema)
        )
    joined = texts.join(spans.hint("shuffle_hash"), "doc_id", "left")
    texts_with_spans = joined.withColumn("cuts", coalesce("cuts", array()))
    schema = "doc_id long, n_words long, n_removed long, cuts array<long>, text string"
    return map_texts(texts_with_spans, _remove_spans, schema)


def find_longest_repeats(docs: DataFrame, seed: int = 5) -> DataFrame:
    """Estimate each document's longest repeat by doubling the window until no candidates remain.

    Returns `doc_id` and `repeat_words`: the largest length `seed * 2**k` at which one of the
    document's windows occurs anywhere else, or 0. Use it to choose `window` for `remove_repeats`.
    """
    texts = select_texts(docs)
    n_buckets = bucket_count(texts)

    def get_doc_ids(bucket: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({"doc_id": np.unique(bucket[DOC])})

    repeat_lengths = texts.select("doc_id", lit(0).cast("long").alias("repeat_words"))
    with Workspace("substrings") as workspace:
        for length, level in _iter_repeat_levels(
            texts, n_buckets, seed, None, workspace
        ):
            doc_ids = workspace.keep(
                partition_by_document(n_buckets).per_bucket(
                    level, get_doc_ids, "doc_id long"
                )
            )
            repeat_lengths = repeat_lengths.union(doc_ids.select("doc_id", lit(length)))
    return repeat_lengths.groupBy("doc_id").agg(
        F.max("repeat_words").alias("repeat_words")
    )


def _iter_repeat_levels(
    texts: DataFrame,
    n_buckets: int,
    length: int,
    max_length: int | None,
    workspace: Workspace,
) -> Iterator[tuple[int, DataFrame]]:
    """Yield (length, repeated windows packed by document), each valid only until the next."""
    by_fingerprint = partition_by_fingerprint(n_buckets)
    by_doc = partition_by_document(n_buckets)

    def filter_repeated(candidates: DataFrame) -> DataFrame:
        return workspace.store(
            by_fingerprint.per_bucket(
                candidates, lambda b: by_doc.pack(repeated(b)), PACKED_RECORDS_SCHEMA
            )
        )

    shingle_func = partial(_shingle_texts, length=length)
    level = filter_repeated(pack_occurrences(texts, shingle_func, by_fingerprint))
    yield length, level
    while length != max_length and not level.isEmpty():
        step = length if max_length is None else min(length, max_length - length)
        extend = partial(_extend_windows, step=step, names=by_fingerprint)
        previous = level
        level = filter_repeated(by_doc.per_bucket(level, extend, PACKED_RECORDS_SCHEMA))
        workspace.release(previous)
        length += step
        yield length, level


def _shingle_texts(texts: pa.Array, length: int) -> Shingles:
    return Words.as_written(texts).shingles(length)


def _extend_windows(bucket: np.ndarray, step: int, names: Parcels) -> pa.RecordBatch:
    """Combine each repeated window with the one `step` words later, if that also repeats."""
    windows = sort_by_position(bucket)
    position_keys = (np.cumsum(run_starts(windows[DOC])) << 32) + windows[START]
    next_idx = np.minimum(
        np.searchsorted(position_keys, position_keys + step), len(position_keys) - 1
    )
    has_next = position_keys[next_idx] == position_keys + step
    extended = windows.compress(has_next, axis=1)
    extended[NAME] = (
        splitmix64(extended[NAME]).view(np.int64) + windows[NAME][next_idx[has_next]]
    )
    extended[LATER] = 0
    return names.pack(extended)


def _merge_duplicate_spans(bucket: np.ndarray, window: int) -> pa.RecordBatch:
    """Merge each document's duplicate windows into disjoint spans, excluding first occurrences."""
    repeats = sort_by_position(bucket.compress(bucket[LATER], axis=1))
    is_start = run_starts(repeats[DOC]) | (np.diff(repeats[START], prepend=0) > window)
    spans = np.stack(
        [repeats[START][is_start], repeats[START][np.roll(is_start, -1)] + window],
        axis=1,
    )
    doc_ids, n_spans = np.unique(repeats[DOC][is_start], return_counts=True)
    return pa.record_batch(
        {"doc_id": doc_ids, "cuts": to_list_array(spans.ravel(), 2 * n_spans)}
    )


def _remove_spans(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = Words.as_written(batch["text"])
    texts = batch["text"].cast(pa.binary()).to_pylist()
    n_removed = np.zeros(len(texts), np.int64)
    for row, span_bounds in enumerate(batch["cuts"].to_pylist()):
        if span_bounds:
            text, starts = (
                texts[row],
                words.starts[words.bounds[row] : words.bounds[row + 1]],
            )
            indent = len(text) - len(text.lstrip())
            offsets = [
                0,
                *np.append(starts - starts[0] + indent, len(text))[span_bounds],
                len(text),
            ]
            texts[row] = b"".join(
                text[a:b] for a, b in zip(offsets[::2], offsets[1::2], strict=True)
            )
            n_removed[row] = sum(span_bounds[1::2]) - sum(span_bounds[::2])
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_words": words.counts,
            "n_removed": n_removed,
            "cuts": batch["cuts"],
            "text": pa.array(texts, pa.binary()).view(pa.string()),
        }
    )
