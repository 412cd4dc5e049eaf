"""Word tokenization and hashing for a batch of texts, directly on Arrow's UTF-8 buffer."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderlake.llm.arrays import lengths_to_offsets, splitmix64, explode_indices
from orderlake.llm.corpus import WHITE_SPACE

_NOT_WHITE_SPACE = bytes(chr(byte) not in WHITE_SPACE for byte in range(256))
_IS_ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = 0xD1342543DE82EF95


@dataclass(frozen=True)
class Shingles:
    """Word n-grams, each with its hash, the row index of its text and its starting word index."""

    hashes: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class Words:
    """Words stored as byte spans of `data`. Text `n` contains words `bounds[n]:bounds[n + 1]`."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def as_written(cls, texts: pa.Array) -> Self:
        """Split on ASCII whitespace, preserving case and punctuation."""
        return cls._runs(texts, _NOT_WHITE_SPACE)

    @classmethod
    def folded(cls, texts: pa.Array) -> Self:
        """Lowercase and tokenize into runs of letters, digits and non-ASCII characters."""
        return cls._runs(pc.utf8_lower(texts), _IS_ALPHANUMERIC)

    @classmethod
    def _runs(cls, texts: pa.Array, word_byte_table: bytes) -> Self:
        # Padding separates the texts and makes an 8-byte read safe from any offset in a word.
        padded = pc.binary_join_element_wise(texts.cast(pa.string()), "", " " * 8)
        offsets = lengths_to_offsets(pc.binary_length(padded).to_numpy())
        data = padded.buffers()[2][: offsets[-1]].to_pybytes()
        in_word = np.frombuffer(data.translate(word_byte_table), bool)
        starts, ends = (
            np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
        )
        return cls(data, starts, ends, np.searchsorted(starts, offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def rows(self) -> np.ndarray:
        """The row index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def previous(self, values: np.ndarray) -> np.ndarray:
        """Lag `values` by one word, filling with 0 at the start of each text."""
        shifted = np.roll(values, 1)
        shifted[self.bounds[:-1][self.counts > 0]] = 0
        return shifted

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes."""
        lengths = self.ends - self.starts
        hashes = splitmix64(self._eight_bytes(self.starts, lengths))
        long_words = np.flatnonzero(lengths > 8)
        if len(long_words):
            n_chunks = (lengths[long_words] - 1) // 8
            parent_idx, chunk_idx = explode_indices(n_chunks)
            word_idx = long_words[parent_idx]
            offsets = 8 * chunk_idx + 8
            chunks = self._eight_bytes(
                self.starts[word_idx] + offsets, lengths[word_idx] - offsets
            )
            chunk_hashes = splitmix64(chunks + splitmix64(offsets))
            hashes[long_words] += np.add.reduceat(
                chunk_hashes, lengths_to_offsets(n_chunks)[:-1]
            )
        return hashes + lengths.view(np.uint64) * _HASH_MULTIPLIER

    def shingles(self, width: int, keep_short: bool = False) -> Shingles:
        """Return all `width`-word shingles. With `keep_short`, a shorter text is one shingle."""
        n_words = self.counts
        text_starts = self.bounds[:-1]
        is_short = (n_words > 0) & (n_words < width) & keep_short
        padded = np.concatenate([self.hashes(), np.zeros(width, np.uint64)])
        hashes = np.zeros(len(self.starts), np.uint64)
        short_hashes = np.zeros(is_short.sum(), np.uint64)
        for offset in range(width):
            hashes *= _HASH_MULTIPLIER
            hashes += padded[offset : offset + len(hashes)]
            short_hashes *= _HASH_MULTIPLIER
            short_hashes += padded[text_starts[is_short] + offset] * (
                offset < n_words[is_short]
            )
        hashes[text_starts[is_short]] = short_hashes
        counts = np.maximum(n_words - width + 1, is_short)
        rows, starts = explode_indices(counts)
        return Shingles(
            splitmix64(hashes[text_starts[rows] + starts]), rows, starts, counts
        )

    def _eight_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        unaligned_view = np.ndarray(
            max(len(self.data) - 7, 0), "<u8", self.data, strides=(1,)
        )
        return unaligned_view[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
