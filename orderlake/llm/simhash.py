"""SimHash fingerprints of sliding windows, and an index for Hamming radius search.

See Charikar, "Similarity Estimation Techniques from Rounding Algorithms" (2002), and Norouzi,
Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing" (2012).
"""

import numpy as np

from orderlake.llm.arrays import lengths_to_offsets, explode_indices

BLOCKS, BLOCK_BITS = 4, 16


def window_fingerprints(
    hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute each window's SimHash by a strict weighted majority vote on each bit of its hashes.

    Each prefix sum counts several bit positions at once, in separate lanes of a 64-bit integer.
    """
    cumulative_weights = lengths_to_offsets(weights)
    totals = (cumulative_weights[ends] - cumulative_weights[starts]).view(np.uint64)
    lane_bits = 8 * np.min_scalar_type(totals.max(initial=0)).itemsize
    low_bit_mask = (2**64 - 1) // (2**lane_bits - 1)
    # Adding this bias sets a lane's top bit if and only if its count exceeds half the total weight.
    bias = (2 ** (lane_bits - 1) - 1 - (totals >> 1)) * low_bit_mask
    fingerprints = np.zeros(len(starts), np.uint64)
    cumsum = np.zeros(len(hashes) + 1, np.uint64)
    for bit in range(lane_bits):
        np.cumsum(
            (hashes >> bit & low_bit_mask) * weights.view(np.uint64), out=cumsum[1:]
        )
        votes = cumsum.take(ends)
        votes -= cumsum.take(starts)
        votes += bias
        votes >>= lane_bits - 1 - bit
        votes &= low_bit_mask << bit
        fingerprints |= votes
    return fingerprints


class HammingIndex:
    """Index for finding all fingerprints within Hamming distance `radius` of a query.

    A matching pair differs by at most `radius // 4` bits in at least one of its four blocks. Each
    block is indexed under every value within that distance, so a query needs only four lookups.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        values = np.arange(2**BLOCK_BITS, dtype=np.uint16)
        flip_masks = values[np.bitwise_count(values) <= radius // BLOCKS]
        self._tables = []
        for block in _blocks(fingerprints):
            keys = (block[:, None] ^ flip_masks).ravel()
            counts = np.bincount(keys, minlength=len(values)).astype(np.int32)
            entries = (np.argsort(keys, kind="stable") // len(flip_masks)).astype(
                np.int32
            )
            self._tables.append(
                (counts, lengths_to_offsets(counts).astype(np.int32), entries)
            )

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and fingerprint indices of all matches, possibly with duplicates."""
        pairs = []
        for block, (counts, offsets, entries) in zip(
            _blocks(queries), self._tables, strict=True
        ):
            candidate_counts = counts.take(block)
            hits = np.flatnonzero(candidate_counts)
            hit, position = explode_indices(candidate_counts[hits])
            query = hits[hit]
            entry = entries.take(offsets.take(block[hits])[hit] + position)
            distances = np.bitwise_count(
                queries[query] ^ self._fingerprints.take(entry)
            )
            matches = np.flatnonzero(distances <= self._radius)
            pairs.append(np.stack([query[matches], entry[matches]]))
        return tuple(np.hstack(pairs))


def _blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, BLOCKS).T
