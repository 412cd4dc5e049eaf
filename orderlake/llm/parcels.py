"""Shuffle one small record per word of a corpus without the overhead of one Spark row per word.

Records are the columns of an int64 matrix. Each task hash-partitions its records into buckets and
emits one compressed row (a parcel) per bucket, and Spark groups these rows by bucket. The bucket
count scales with the corpus size so that a bucket always fits in a task's memory.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from zstandard import ZstdCompressor, ZstdDecompressor

from orderlake.llm.arrays import lengths_to_offsets, run_starts, splitmix64
from orderlake.llm.corpus import total_text_bytes
from orderlake.session import get_shuffle_partitions

PACKED_RECORDS_SCHEMA = "bucket long, n_records long, parcel binary"

# Target bytes of input text per bucket, and per batch packed by a task.
BUCKET_TEXT_BYTES = 2**22

# Minimum bucket size when using smaller buckets to increase parallelism.
SMALLEST_BUCKET_BYTES = 2**19

# Above this many buckets, each packed row would be too small to justify the packing overhead.
MAX_FAN_OUT = 2**14


def bucket_count(texts: DataFrame) -> int:
    """Return the number of buckets needed to hold one record per word and keep all tasks busy."""
    n_bytes = total_text_bytes(texts)
    n_tasks = get_shuffle_partitions(texts.sparkSession)
    return max(
        n_bytes // BUCKET_TEXT_BYTES + 1, min(n_tasks, n_bytes // SMALLEST_BUCKET_BYTES)
    )


@dataclass(frozen=True)
class Parcels:
    """Partitioner and serialiser for shuffling one type of record.

    `route` pre-aggregates a task's records and returns them with their partitioning hashes.
    `rising` lists the mostly ascending fields, which are delta-encoded. Above `max_fan_out`
    buckets, the shuffle has two stages: records go to a nearby bucket first and are repacked there.
    """

    buckets: int
    n_fields: int
    route: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]
    rising: list[int]
    max_fan_out: int = MAX_FAN_OUT

    def pack(self, records: np.ndarray) -> pa.RecordBatch:
        """Partition and compress the records into rows of `PACKED_RECORDS_SCHEMA`."""
        is_two_stage = self.buckets > self.max_fan_out
        return self._pack(
            records, neighbours=math.isqrt(self.buckets) + 1 if is_two_stage else 1
        )

    def per_bucket(
        self,
        packed_df: DataFrame,
        func: Callable[[np.ndarray], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Apply `func` to all records in each bucket. Record order is not guaranteed."""
        if self.buckets > self.max_fan_out:
            packed_df = self._grouped(
                packed_df, lambda records: self._pack(records, 1), PACKED_RECORDS_SCHEMA
            )
        return self._grouped(packed_df, func, schema)

    def _grouped(self, packed_df: DataFrame, func: Callable, schema: str) -> DataFrame:
        def process_bucket(bucket: pa.Table) -> pa.Table:
            return pa.Table.from_batches([func(self._unpack(bucket))])

        return packed_df.groupBy("bucket").applyInArrow(process_bucket, schema)

    def _pack(self, records: np.ndarray, neighbours: int) -> pa.RecordBatch:
        records, hashes = self.route(records)
        targets = hashes % self.buckets
        if neighbours > 1:
            targets += (
                splitmix64(hashes.sum(keepdims=True)) % neighbours
                - targets % neighbours
            )
        targets = targets.astype(np.min_scalar_type(self.buckets + neighbours))
        order = np.argsort(targets, kind="stable")
        records = records.take(order, axis=1)
        targets = targets[order]
        offsets = np.append(np.flatnonzero(run_starts(targets)), len(targets))
        for field in self.rising:
            base_values = records[field, offsets[:-1]]
            records[field, 1:] = np.diff(records[field])
            records[field, offsets[:-1]] = base_values
        # Split each field into byte planes so that zero bytes form runs and compress well.
        planes = records.view(np.uint8).reshape(self.n_fields, -1, 8).transpose(0, 2, 1)
        compress = ZstdCompressor(level=1).compress
        payloads = [
            compress(planes[:, :, start:end].copy())
            for start, end in pairwise(offsets.tolist())
        ]
        return pa.record_batch(
            {
                "bucket": targets[offsets[:-1]].astype(np.int64),
                "n_records": np.diff(offsets),
                "parcel": pa.array(payloads, pa.binary()),
            }
        )

    def _unpack(self, bucket: pa.Table) -> np.ndarray:
        record_counts = bucket["n_records"].to_numpy()
        offsets = lengths_to_offsets(record_counts)
        planes = np.empty((self.n_fields, 8, offsets[-1]), np.uint8)
        decompress = ZstdDecompressor().decompress
        for (start, end), payload in zip(
            pairwise(offsets.tolist()), bucket["parcel"], strict=True
        ):
            decompressed = np.frombuffer(decompress(payload.as_py()), np.uint8)
            planes[:, :, start:end] = decompressed.reshape(self.n_fields, 8, -1)
        records = planes.reshape(self.n_fields, -1).view(np.int64)
        for field, values in enumerate(records):
            values[:] = np.stack(planes[field], axis=1).view(np.int64).ravel()
            if field in self.rising:
                values[offsets[1:-1]] -= np.add.reduceat(values, offsets[:-1])[:-1]
                np.cumsum(values, out=values)
        return records
