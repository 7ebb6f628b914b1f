"""Vectorised word splitting and hashing for batches of texts.

A word is a maximal run of characters other than ASCII whitespace. A null text has no words.
"""

from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from presstrace.llm.arrays import ArrowArray, filter_offsets, get_bytes_and_offsets

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_LONG_WORD_BYTES = 64
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def is_ascii_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def combine_hashes(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Combine two values into an order-dependent 64-bit hash."""
    mixed = left * _GOLDEN
    mixed ^= mixed >> 32
    mixed += right
    for shift, multiplier in ((30, _FIRST), (27, _SECOND)):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash the word n-gram starting at each position. Hashes of n-grams that overrun their text are invalid."""
    if n == 1:
        return hashes
    half_hashes = hash_ngrams(hashes, n // 2)
    combined = combine_hashes(half_hashes, np.roll(half_hashes, -(n // 2)))
    return combine_hashes(combined, np.roll(hashes, 1 - n)) if n % 2 else combined


class Words:
    """Texts split into words. Word ``i`` is ``data[starts[i]:ends[i]]``; ``bounds`` indexes each text's first word."""

    def __init__(self, texts: ArrowArray):
        # Pad with eight spaces to separate the texts and keep eight-byte reads of any word in bounds.
        empty, padding = (pa.scalar(text, pa.large_string()) for text in ("", " " * 8))
        padded = pc.binary_join_element_wise(
            texts.cast(pa.large_string()).fill_null(empty), empty, padding
        )
        self.data, offsets = get_bytes_and_offsets(padded)
        self._edges = np.flatnonzero(
            np.diff(is_ascii_whitespace(self.data), prepend=True)
        )
        self.starts, self.ends = self._edges[0::2], self._edges[1::2]
        self.bounds = np.searchsorted(self.starts, offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        lengths = self.ends - self.starts
        hashes = lengths.astype(np.uint64)
        if not len(hashes):
            return hashes
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        hashes = combine_hashes(
            hashes, uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            hashes[pending] = combine_hashes(
                hashes[pending],
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)],
            )
            pending = pending[remaining > 8]
        for word_index in pending:
            digest = blake2b(
                self.data[self.starts[word_index] : self.ends[word_index]],
                digest_size=8,
            ).digest()
            hashes[word_index] = int.from_bytes(digest)
        return hashes

    def joined(self, mask: np.ndarray) -> pa.Array:
        """Rebuild each text from the words selected by ``mask``, separated by single spaces."""
        offsets = pa.py_buffer(np.append(self._edges, len(self.data)))
        words_and_separators = pa.LargeStringArray.from_buffers(
            len(self._edges), offsets, pa.py_buffer(self.data)
        )
        selected_words = words_and_separators.take(2 * np.flatnonzero(mask))
        words_per_text = pa.LargeListArray.from_arrays(
            filter_offsets(self.bounds, mask), selected_words
        )
        return pc.binary_join(words_per_text, pa.scalar(" ", pa.large_string())).cast(
            pa.string()
        )
