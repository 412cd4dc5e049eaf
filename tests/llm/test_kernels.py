"""Test word hashing, packed record shuffling and fingerprints against plain Python references."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlake.llm.arrays import splitmix64
from orderlake.llm.occurrences import DOC, NAME, partition_by_fingerprint
from orderlake.llm.parcels import PACKED_RECORDS_SCHEMA, Parcels
from orderlake.llm.simhash import HammingIndex, window_fingerprints
from orderlake.llm.words import Words
from tests.llm.texts import words_of
from tests.support import collect_sorted_rows

TEXT_FRAGMENTS = ["a", "b", "é", "\x00", " ", "\n", " ", "12345678", "87654321"]


@settings(deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join)),
    st.integers(1, 3),
)
def test_shingle_hashes_match_iff_words_match(texts, width):
    shingles = Words.as_written(pa.array(["skipped", *texts])[1:]).shingles(
        width, keep_short=True
    )
    expected = [
        tuple(words[start : start + width])
        for words in map(words_of, texts)
        for start in range(max(len(words) - width + 1, bool(words)))
    ]
    pairs = set(zip(expected, shingles.hashes.tolist(), strict=True))
    assert len(pairs) == len(set(expected)) == len(set(shingles.hashes.tolist()))


@pytest.mark.parametrize("max_fan_out", [100, 4])
def test_packed_records_are_bucketed_by_key(spark, max_fan_out):
    partitioner = Parcels(
        13, 2, lambda records: (records, splitmix64(records[0])), [1], max_fan_out
    )

    def pack_batches(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            yield partitioner.pack(np.stack([ids % 50, ids * 2**52]))

    def count_distinct_by_key(bucket):
        keys, counts = np.unique(np.unique(bucket, axis=1)[0], return_counts=True)
        return pa.record_batch({"key": keys, "n": counts})

    packed_df = spark.range(-1000, 1000, numPartitions=7).mapInArrow(
        pack_batches, PACKED_RECORDS_SCHEMA
    )
    assert packed_df.count() <= 7 * max_fan_out
    counts_df = partitioner.per_bucket(
        packed_df, count_distinct_by_key, "key long, n long"
    )
    assert collect_sorted_rows(counts_df) == [(key, 40) for key in range(50)]


def test_hot_fingerprint_is_distributed_across_buckets():
    records = np.zeros((4, 10_000), np.int64)
    records[NAME], records[DOC] = 7, np.arange(10_000)
    assert (
        max(partition_by_fingerprint(20).pack(records)["n_records"].to_pylist()) < 600
    )


@pytest.mark.parametrize("size", [1, 6, 63, 400, 30_000])
def test_fingerprints_match_bitwise_weighted_majority(size):
    rng = np.random.default_rng(size)
    hashes = splitmix64(np.arange(size + 20))
    weights = rng.integers(1, 5, size + 20)
    signs = ((hashes[:, None] >> np.arange(64, dtype=np.uint64)) & 1).astype(
        int
    ) * 2 - 1
    starts = np.arange(20)
    weighted_sums = [
        weights[start : start + size] @ signs[start : start + size] for start in starts
    ]
    expected = [
        sum(2**bit for bit in range(64) if bit_sums[bit] > 0)
        for bit_sums in weighted_sums
    ]
    assert (
        window_fingerprints(hashes, weights, starts, starts + size).tolist() == expected
    )


@pytest.mark.parametrize("radius", [0, 3, 8, 11])
def test_hamming_radius_search_matches_brute_force(radius):
    rng = np.random.default_rng(1)
    fingerprints = splitmix64(np.arange(300))
    flip_masks = [
        sum(2 ** int(bit) for bit in rng.choice(64, n % 15, replace=False))
        for n in range(3000)
    ]
    queries = np.repeat(fingerprints, 10) ^ np.array(flip_masks, np.uint64)
    expected = np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    assert set(zip(*HammingIndex(fingerprints, radius).search(queries))) == set(
        zip(*expected)
    )
