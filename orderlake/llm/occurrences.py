"""Find word sequences that occur more than once in a corpus.

An occurrence record holds a sequence's 64-bit fingerprint (`NAME`), its document id (`DOC`), its
starting word position (`START`) and a flag (`LATER`) that is set once the fingerprint is known to
occur earlier, ordering by document and then by position.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderlake.llm.arrays import map_texts, run_starts, splitmix64
from orderlake.llm.parcels import BUCKET_TEXT_BYTES, PACKED_RECORDS_SCHEMA, Parcels
from orderlake.llm.words import Shingles

NAME, DOC, START, LATER = range(4)


def partition_by_fingerprint(n_buckets: int) -> Parcels:
    """Return a partitioner that groups occurrences by fingerprint, as required by `repeated`.

    A task sends only its first two occurrences of a fingerprint to that fingerprint's bucket. The
    rest are known duplicates and are partitioned by document, so frequent sequences cause no skew.
    """

    def route(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        duplicate_idx, rank = _rank_duplicates(records)
        records[LATER, duplicate_idx[rank >= 2]] = 1
        return records, splitmix64(
            np.where(records[LATER], records[DOC], records[NAME])
        )

    return Parcels(n_buckets, 4, route, rising=[DOC, START])


def partition_by_document(n_buckets: int) -> Parcels:
    """Return a partitioner that groups occurrences by document."""

    def route(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sorted_records = sort_by_position(records)
        return sorted_records, splitmix64(sorted_records[DOC])

    return Parcels(n_buckets, 4, route, rising=[DOC, START])


def pack_occurrences(
    texts: DataFrame, shingle_func: Callable[[pa.Array], Shingles], partitioner: Parcels
) -> DataFrame:
    """Return packed occurrence records for every shingle in the texts."""

    def pack_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingles = shingle_func(batch["text"])
        records = np.zeros((4, len(shingles.hashes)), np.int64)
        records[NAME] = shingles.hashes.view(np.int64)
        records[DOC] = batch["doc_id"].to_numpy()[shingles.rows]
        records[START] = shingles.starts
        return partitioner.pack(records)

    # Sort so that a retried task sees the same batches and routes each record to the same bucket.
    sorted_texts = texts.sortWithinPartitions("doc_id")
    return map_texts(sorted_texts, pack_batch, PACKED_RECORDS_SCHEMA, BUCKET_TEXT_BYTES)


def repeated(bucket: np.ndarray) -> np.ndarray:
    """Return a `partition_by_fingerprint` bucket's repeated occurrences, with `LATER` finalised."""
    duplicate_idx, rank = _rank_duplicates(bucket)
    bucket[LATER, duplicate_idx[rank >= 1]] = 1
    is_repeated = bucket[LATER] == 1
    is_repeated[duplicate_idx] = True
    return bucket.compress(is_repeated, axis=1)


def sort_by_position(records: np.ndarray) -> np.ndarray:
    """Return the occurrences sorted by document id and start position."""
    return records.take(np.lexsort((records[START], records[DOC])), axis=1)


def _rank_duplicates(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of records sharing a fingerprint, and their 0-based rank in each group."""
    order = np.argsort(records[NAME])
    is_first = run_starts(records[NAME][order])
    indices = np.sort(order[~(is_first & np.roll(is_first, -1))])
    indices = indices[
        np.lexsort([records[field][indices] for field in (START, DOC, NAME)])
    ]
    position = np.arange(len(indices))
    return indices, position - np.maximum.accumulate(
        position * run_starts(records[NAME][indices])
    )
