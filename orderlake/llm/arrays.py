"""NumPy helpers for ragged arrays: many short sequences stored in one flat array."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col


def map_texts(
    texts: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    slice_bytes: int = 2**19,
) -> DataFrame:
    """Apply `func` to record batch slices, each with about `slice_bytes` of `text`.

    Task memory then depends on the slice size and the longest text, not on Spark's batch size.
    """

    def map_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, length in _iter_slices(batch["text"], slice_bytes):
                yield func(batch.slice(start, length))

    return texts.mapInArrow(map_slices, schema)


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], data_type: str, slice_bytes: int = 2**19
) -> Column:
    """Apply `func` to slices of `text` as an Arrow UDF. Other columns never leave the JVM."""

    @arrow_udf(data_type)
    def text_udf(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        return pa.concat_arrays(
            [func(texts.slice(*span)) for span in _iter_slices(texts, slice_bytes)]
        )

    return text_udf(col("text").cast("string"))


def apply_text_predicate(
    predicate: Callable[[pa.Array], np.ndarray], slice_bytes: int = 2**19
) -> Column:
    """Evaluate `predicate` on slices of `text` and return a boolean column."""
    return apply_text_udf(
        lambda texts: pa.array(predicate(texts)), "boolean", slice_bytes
    )


def _iter_slices(texts: pa.Array, slice_bytes: int) -> Iterator[tuple[int, int]]:
    sizes = pc.binary_length(texts).to_numpy()
    starts = np.flatnonzero(run_starts(lengths_to_offsets(sizes)[:-1] // slice_bytes))
    return zip(starts, np.diff(starts, append=len(sizes)), strict=True)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the bijective SplitMix64 mixing function."""
    mixed = values.view(np.uint64) + 0x9E3779B97F4A7C15
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= factor
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def explode_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given sequence lengths, return each element's parent index and position in its parent."""
    parent_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - lengths_to_offsets(lengths)[parent_indices],
    )


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def lookup_indices(keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query in the sorted `keys`, or `len(keys)` if it is missing."""
    indices = np.searchsorted(keys, queries)
    if len(keys):
        indices[keys.take(indices, mode="clip") != queries] = len(keys)
    return indices


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and sequence lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))
