"""Vectorized tokenization and hashing of text batches, without allocating a Python object per word."""

import string
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from channelmart.llm import ragged

# Lowercases A-Z and maps non-alphanumeric ASCII characters to a zero byte.
_CASE_FOLD_TABLE = bytes(
    byte if byte > 127 or chr(byte) in string.ascii_letters + string.digits else 0
    for byte in range(256)
).lower()
_NON_ASCII_SEPARATORS = r"[^\x00-\x7F\pL\pN\pM]"
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function, so that every output bit depends on every input bit."""
    mixed = values.astype(np.uint64, copy=False) + GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def read_packed_bytes(
    padded: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Read ``lengths`` bytes (at most 8) at each offset as a uint64. Eight bytes must be readable at every offset."""
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    return uint64_view[offsets] & _BYTE_MASKS.take(lengths, mode="clip")


class TokenizedTexts:
    """A batch of texts as a flat sequence of words. Text ``i`` spans word indices ``bounds[i]:bounds[i + 1]``.

    A word is a contiguous sequence of ASCII letters, digits and non-ASCII characters. ASCII letters are lowercased.
    """

    def __init__(self, texts: pa.Array):
        data, text_bounds = ragged.from_arrow(
            pc.binary_join_element_wise("", texts.cast(pa.string()), " ")
        )
        self.data = np.frombuffer(
            data.tobytes().translate(_CASE_FOLD_TABLE) + bytes(8), np.uint8
        )
        is_word_byte = self.data != 0
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = boundaries[::2]
        self.sizes = boundaries[1::2] - self.starts
        self.bounds = np.searchsorted(self.starts, text_bounds)
        self.counts = np.diff(self.bounds)

    @classmethod
    def in_any_script(cls, texts: pa.Array) -> Self:
        """Tokenize texts into lowercase sequences of Unicode letters, marks and digits."""
        return cls(
            pc.replace_substring_regex(pc.utf8_lower(texts), _NON_ASCII_SEPARATORS, " ")
        )

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return ragged.owners(self.counts)

    @cached_property
    def positions(self) -> np.ndarray:
        """The zero-based position of each word within its text."""
        return ragged.ranges(0, self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.counts, self.counts) - self.positions

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each full word, computed in 8-byte chunks."""
        hashes = mix64(read_packed_bytes(self.data, self.starts, self.sizes))
        long_words = np.flatnonzero(self.sizes > 8)
        extra_chunk_counts = (self.sizes[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_chunk_counts)
        offsets = 8 * ragged.ranges(1, extra_chunk_counts)
        chunks = read_packed_bytes(
            self.data,
            self.starts[word_indices] + offsets,
            self.sizes[word_indices] - offsets,
        )
        np.add.at(hashes, word_indices, mix64(chunks + mix64(offsets)))
        return hashes

    def beginnings(self, indices: np.ndarray, size: int) -> np.ndarray:
        """Hash the first ``size`` bytes (at most 8) of the given words. Prefix hashes differ from full-word hashes."""
        return mix64(
            ~read_packed_bytes(
                self.data, self.starts[indices], np.minimum(self.sizes[indices], size)
            )
        )

    def shingles(self, size: int) -> np.ndarray:
        """Hash the shingle of ``size`` words starting at each word, truncated at the end of its text."""
        totals = self.hashes.copy()
        for offset, multiplier in enumerate(mix64(np.arange(1, size)) | 1, start=1):
            totals[:-offset] += (
                self.hashes[offset:] * multiplier * (self.remaining[:-offset] > offset)
            )
        return mix64(totals)

    def shingle_starts(self, size: int) -> np.ndarray:
        """Return the start index of each full shingle of ``size`` words. A shorter text counts as one shingle."""
        return np.flatnonzero((self.remaining >= size) | (self.positions == 0))

    def runs(self, start_indices: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Return the ``counts`` consecutive words from each start index as a list of strings."""
        word_indices = ragged.ranges(start_indices, counts)
        word_bytes = self.data[
            ragged.ranges(self.starts[word_indices], self.sizes[word_indices])
        ]
        words = ragged.to_arrow(
            word_bytes, ragged.sizes_to_bounds(self.sizes[word_indices])
        ).cast(pa.string())
        return pa.ListArray.from_arrays(ragged.sizes_to_bounds(counts), words)
